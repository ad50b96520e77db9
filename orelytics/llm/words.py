"""Vectorised hashing of the words of many texts at once.

Words are runs of characters other than the space and ``\\t \\n \\v \\f \\r``.
These six are single bytes in UTF-8 and never part of a longer character, so
words are found in the encoded bytes. Hashes are polynomials modulo 2**64
with odd bases: prefix sums give the hash of any stretch, and multiplying by
a power of the base's inverse makes it independent of the stretch's position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1B54A32D192ED03
# Texts are hashed together until their bytes pass this bound.
CHUNK_BYTES = 1 << 18

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[32, 9, 10, 11, 12, 13]] = True
# Blanks, other control characters, and ASCII punctuation but the apostrophe.
PUNCTUATION = np.array([byte < 48 and byte != 39 or 58 <= byte < 65 or 91 <= byte < 97 or 123 <= byte < 128 for byte in range(256)])
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n - 1)`` modulo 2**64 (kept for the next call)."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 4 * CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) <= 8 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finalizer)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each pair of positions."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, n), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), n + 1)[starts]


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about :data:`CHUNK_BYTES`; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > CHUNK_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_spans(texts: list[bytes], separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the joined texts, start and end of each word in them, and how
    many words each text has."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(separators[data].view(np.int8)))
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    upto = np.searchsorted(starts, np.cumsum(lengths) + 1)
    return data, starts, ends, np.diff(upto, prepend=0)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    return mix(stretch_hashes(data + np.uint64(1), starts, ends, BYTE_BASE))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` consecutive word hashes."""
    first = np.arange(max(0, len(words) - size + 1))
    return mix(stretch_hashes(words, first, first + size, WORD_BASE))
