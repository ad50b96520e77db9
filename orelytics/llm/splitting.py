"""Vectorised splitting of texts into the pieces that byte-pair encoding merges.

The pieces are the matches of the byte-level split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs. Every character becomes a symbol (its class, plus
what the pattern's lookaheads see), every symbol is a function from the
splitter's state before the character to the state after it, and such
functions compose associatively. Composing them block by block and then
scanning over the blocks gives the state before every character at once; a
lookup then tells which characters begin a piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import tiktoken

from orelytics.llm.words import BYTE_BASE, stretch_hashes

# States: what the piece under way consists of.
START, LETTERS, NUMBERS, OTHERS, BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)
# Symbols. A blank is the last of its run only if more text follows it.
(LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, SHORT_SUFFIX, LONG_SUFFIX, EDGE) = range(9)
# Characters matched by \s.
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Texts are split together until they pass this many characters.
CHUNK_CHARS = 1 << 19
_BLOCK = 64


def _step(symbol: int, state: int) -> tuple[int, bool]:
    """State after a symbol, and whether its character begins a piece."""
    if symbol == EDGE:
        return START, True
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return START, False
    if symbol in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (OTHERS, AFTER_SPACE):
            return OTHERS, False
        return (ONE_MORE if symbol == SHORT_SUFFIX else TWO_MORE), True
    if symbol == LAST_SPACE:
        return AFTER_SPACE, True
    if symbol == LAST_BLANK:
        return START, True
    run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS}[symbol]
    return run, state != run and (state != AFTER_SPACE or symbol == BLANK)


def _members(character_class: str) -> np.ndarray:
    """Code points of a regular-expression class such as ``\\p{L}``, as the
    tokenizer library knows them; Python's own Unicode tables may be older."""
    library = tiktoken.Encoding("class", pat_str=f"{character_class}+", mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    return np.frombuffer(bytes(library.encode_ordinary(characters)).decode().encode("utf-32-le"), dtype=np.uint32)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point; begins[symbol * 8 + state]; the composition
    table of all reachable transition functions, and what they do to a state.
    Function ``i`` below 9 is that of symbol ``i``."""
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    classes[_members(r"\p{L}")] = LETTER
    classes[_members(r"\p{N}")] = NUMBER
    classes[WHITE_SPACE] = BLANK
    begins = np.array([_step(symbol, state)[1] for symbol in range(9) for state in range(8)])
    functions = [tuple(_step(symbol, state)[0] for state in range(8)) for symbol in range(9)]
    index: dict[tuple[int, ...], int] = {}
    for i, function in enumerate(functions):
        index.setdefault(function, i)
    pairs: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):  # close the set under composition
        done = len(functions)
        for i in range(done):
            for j in range(done):
                if (i, j) not in pairs:
                    both = tuple(functions[j][state] for state in functions[i])
                    if both not in index:
                        index[both] = len(functions)
                        functions.append(both)
                    pairs[i, j] = index[both]
    count = len(functions)
    compose = np.array([pairs[i, j] for i in range(count) for j in range(count)], dtype=np.int32)
    return classes, begins, compose, np.array(functions, dtype=np.int32).ravel()


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The splitter's state before each symbol, by an associative scan."""
    _, _, compose, apply = _tables()
    count = len(apply) // 8
    blocks = -(-len(symbols) // _BLOCK)
    padded = np.full(blocks * _BLOCK, EDGE, dtype=np.int32)
    padded[: len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(blocks, _BLOCK).T)
    total = columns[0]
    for column in columns[1:]:
        total = compose.take(total * count + column)
    reach = 1
    while reach < blocks:
        total = np.concatenate([total[:reach], compose.take(total[:-reach] * count + total[reach:])])
        reach *= 2
    state = np.concatenate([[START], apply.take(total[:-1] * 8 + START)]).astype(np.int32)
    before = np.empty_like(columns)
    for i, column in enumerate(columns):
        before[i] = state
        state = apply.take(column * 8 + state)
    return before.T.ravel()[: len(symbols)]


def piece_spans(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, their code points, start and end of each piece in
    them, and how many pieces each text has."""
    joined = "\0".join(["", *texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    classes, begins, _, _ = _tables()
    symbols = classes[codes]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    edges = np.concatenate([[0], np.cumsum(lengths)])
    symbols[edges] = EDGE
    following = symbols[1:]
    last = np.flatnonzero((symbols[:-1] == BLANK) & (following != BLANK) & (following != EDGE))
    symbols[last] = np.where(codes[last] == 32, LAST_SPACE, LAST_BLANK)
    marks = np.flatnonzero(codes == 39)
    if len(marks):
        after = [joined[i + 1:i + 3] for i in marks.tolist()]
        symbols[marks[[a[:1] in ("s", "t", "m", "d") for a in after]]] = SHORT_SUFFIX
        symbols[marks[[a in ("re", "ve", "ll") for a in after]]] = LONG_SUFFIX
    cuts = np.flatnonzero(begins.take(symbols * np.int32(8) + _states_before(symbols)))
    inside = symbols[cuts] != EDGE  # an edge is a piece of its own, and none of the texts'
    starts, ends = cuts[inside], np.append(cuts[1:], len(codes))[inside]
    return joined, codes, starts, ends, np.diff(np.searchsorted(starts, edges))


def split_texts(texts: list[str]) -> list[list[str]]:
    """The pieces of each text."""
    joined, _, starts, ends, counts = piece_spans(texts)
    pieces = [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    upto = np.cumsum(counts).tolist()
    return [pieces[end - count:end] for end, count in zip(upto, counts.tolist())]


def text_chunks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in lists of about :data:`CHUNK_CHARS`; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > CHUNK_CHARS:
            yield texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield texts[first:]


class PieceCache:
    """Token ids of the pieces seen so far, found by a 64-bit hash of the piece.

    ``merge`` gives the ids of each piece of a list; it runs once per distinct
    piece. Everything else is arrays, about 30 bytes a piece, and the cache
    starts anew when it holds ``limit`` pieces or four times as many ids.
    """

    def __init__(self, merge: Callable[[list[str]], list[list[int]]], limit: int = 1_000_000):
        self.merge, self.limit = merge, limit
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # ascending
        self.places = np.zeros((0, 2), dtype=np.int64)  # begin in `ids`, and count
        self.ids, self.used = np.zeros(1 << 16, dtype=np.int32), 0

    def look_up(self, hashes: np.ndarray, piece_at: Callable[[int], str]) -> np.ndarray:
        """Where the ids of pieces lie in ``self.ids``, for ascending distinct
        hashes; ``piece_at(i)`` is the piece with the i-th of them."""
        if len(self.hashes) + len(hashes) > self.limit or self.used > 4 * self.limit:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            merged = self.merge([piece_at(i) for i in np.flatnonzero(new).tolist()])
            counts = np.fromiter(map(len, merged), dtype=np.int64, count=len(merged))
            total = int(counts.sum())
            if self.used + total > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + total, dtype=np.int32)])
            self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(merged), dtype=np.int32, count=total)
            places = np.column_stack([self.used + np.cumsum(counts) - counts, counts])
            self.used += total
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.places = np.insert(self.places, at[new], places, axis=0)
            at = np.searchsorted(self.hashes, hashes)
        return self.places[at]


def encode_texts(texts: list[str], pieces: PieceCache) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and how many ids each text has.

    Each distinct piece of a chunk is looked up once; its ids are then copied
    to every place where it stands.
    """
    all_ids, all_sizes = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
    for chunk in text_chunks(texts):
        joined, codes, starts, ends, counts = piece_spans(chunk)
        hashes = stretch_hashes(codes + np.uint64(1), starts, ends, BYTE_BASE)
        hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        places = pieces.look_up(hashes, lambda i: joined[starts[first[i]]:ends[first[i]]])
        sizes = places[which, 1]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(places[which, 0] - upto[:-1], sizes)
        source += np.arange(len(source))
        all_ids.append(pieces.ids[source])
        all_sizes.append(np.diff(upto[np.concatenate([[0], np.cumsum(counts)])]))
    return np.concatenate(all_ids), np.concatenate(all_sizes)
