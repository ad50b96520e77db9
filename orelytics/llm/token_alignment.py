"""Alignment of two tokenizers' tokens, with corpus-wide counts of aligned ids.

A byte-level BPE (A) and a SentencePiece model (B) cut the same bytes, a space
and the text. Where tokens of both end at the same byte, a group ends. All A
and B tokens of a group are linked, and a pair of ids counts as many documents
as hold it linked. The counts tell which B ids stand for an A id in practice,
which is what moving embeddings or logits from one vocabulary to another needs.

The counts come from three steps:

1. Tasks align their documents and store, for each id pair they saw, in how
   many of their documents it is linked.
2. The distinct pairs get a minimal perfect hash (:class:`PairIndex`). Tasks add
   their counts into dense vectors indexed by it, which are summed in a tree.
3. A second pass aligns the documents again and looks the counts up.

An index and its counts travel to every task, so one index holds at most
``index_pairs`` pairs (24 bytes each). Pairs beyond that form further indexes,
each with whole A ids, and the second pass runs once for each of them.

Both models work on one word at a time: neither has a token that runs from
another character into a space. A word with its spaces is therefore aligned
once and looked up afterwards.

Defined results: a text that is NULL or empty, or that either tokenizer doesn't
reproduce byte for byte (``\\u2581`` is a space to B), has no tokens: all its
numbers are 0 and its groups are an empty string. Repeated rows count as
documents of their own. Other columns are kept; only one that has the name of
the output column is replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orelytics.llm.batches import text_pieces, with_text_columns
from orelytics.llm.packed_ids import tokenizer_pieces
from orelytics.llm.pair_index import PairIndex
from orelytics.llm.splitting import encode_texts
from orelytics.session import run_dir
from orelytics.sources.tables import read_table

# Pairs of one index: 24 bytes each in the memory of every task.
INDEX_PAIRS = 1 << 22
# Counters of one row of the tree sum.
BLOCK = 1 << 14
# Tasks' vectors are summed in this many groups first.
FAN_IN = 32
# Words a task remembers before it starts anew.
KNOWN_WORDS = 400_000

# Words that are encoded as one text.
JOINED_WORDS = 20_000

# A new word begins at a space after anything but white space; the space is cut off.
_WORDS = re.compile(r"(?<=\S) ")

ALIGNMENT = StructType([*(StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
                        StructField("groups", StringType())])
_NUMBERS = len(ALIGNMENT.fields) - 1


class Words(NamedTuple):
    """Alignment of a list of words; links are distinct id pairs per word."""

    intact: np.ndarray  # whether both tokenizers reproduce the word
    sizes: np.ndarray  # a row per word: A tokens, B tokens, groups, links
    groups: list[str]
    link_word: np.ndarray
    link_pair: np.ndarray  # A's id in the upper 32 bits, B's below
    link_times: np.ndarray


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0 .. size-1 for each size, one after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _in_order(parts: list[np.ndarray], order: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Ids of the words ``order``, one after another, put in the words' own order."""
    ids = np.concatenate([np.zeros(0, dtype=np.int64), *parts])
    begins = np.zeros(len(counts), dtype=np.int64)
    begins[order] = np.cumsum(counts[order]) - counts[order]
    return ids[np.repeat(begins, counts) + _ranges(counts)]


class Aligner:
    """Both tokenizers, and what their tokens stand for."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = tokenizer_pieces(tokenizer_json)
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=False)
        self.a_sizes = np.zeros(max(vocabulary.values(), default=-1) + 1, dtype=np.int64)
        for token, number in vocabulary.items():  # a letter stands for a byte
            self.a_sizes[number] = len(token)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [self._piece_bytes(number) for number in range(self.b.get_piece_size())]
        self.space = self.b.piece_to_id("▁")
        self.b_sizes = np.array([len(token) for token in self.b_bytes], dtype=np.int64)
        # Every id as text with the sign that may follow it.
        ids = range(max(len(self.a_sizes), len(self.b_sizes)))
        self.marked = np.array([f"{number}{sign}" for sign in ",|;" for number in ids], dtype=object)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        if self.b.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def align(self, words: list[str], written: bool = True) -> Words:
        """Align words, each with a space before it. ``written`` asks for the
        groups as text."""
        a, b, counts = self._encoded(words)
        a_count, b_count = counts.T
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        group_word = np.zeros(len(ends), dtype=np.int64)
        group_word[a_group] = np.repeat(np.arange(len(words)), a_count)

        sizes = np.zeros((len(words), 4), dtype=np.int64)
        sizes[:, 0], sizes[:, 1] = a_count, b_count
        sizes[:, 2] = np.bincount(group_word, minlength=len(words))
        in_group = np.bincount(a_group, minlength=len(ends)) * np.bincount(b_group, minlength=len(ends))
        np.add.at(sizes[:, 3], group_word, in_group)
        pair, word, times = self._links(a, a_group, b, b_group, group_word)
        groups = self._written(len(words), a, a_group, b, b_group, group_word) if written else []
        return Words(a_count > 0, sizes, groups, word, pair, times)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A's and B's ids of all words, and how many of each a word has: none
        if either tokenizer doesn't reproduce it.

        Many words are encoded as one text and told apart by their bytes. A
        text that doesn't come back whole is halved until the words at fault
        stand alone. So do words at a text's end that end in white space.
        """
        a_parts, b_parts, counts = [], [], np.zeros((len(words), 2), dtype=np.int64)
        loose = [i for i, word in enumerate(words) if not word or word[-1].isspace()]
        rest = np.delete(np.arange(len(words)), loose)
        blocks = [rest[i:i + JOINED_WORDS] for i in range(0, len(rest), JOINED_WORDS)] + [np.array([i]) for i in loose]
        order = []
        while blocks:
            block = blocks.pop()
            inside = [words[i] for i in block.tolist()]
            joined = " ".join(inside)
            data = b" " + joined.encode()
            a, _ = encode_texts([" " + joined], self.a)
            b = self.b.encode(joined) or [self.space]  # B finds nothing in an empty word, although it puts a space before it
            # A writes bytes as they are, or leaves out those it has no token for.
            if len(data) == self.a_sizes[a].sum() and data == b"".join([self.b_bytes[i] for i in b]):
                ends = np.cumsum(np.fromiter(map(len, map(str.encode, inside)), dtype=np.int64, count=len(inside)) + 1)
                for side, ids, sizes, parts in ((0, a, self.a_sizes, a_parts), (1, b, self.b_sizes, b_parts)):
                    parts.append(np.array(ids, dtype=np.int64))
                    counts[block, side] = np.diff(np.searchsorted(np.cumsum(sizes[parts[-1]]), ends, side="right"), prepend=0)
                order.append(block)
            elif len(block) > 1:
                blocks += [block[: len(block) // 2], block[len(block) // 2:]]
        order = np.concatenate([np.zeros(0, dtype=np.int64), *order])
        return _in_order(a_parts, order, counts[:, 0]), _in_order(b_parts, order, counts[:, 1]), counts

    @staticmethod
    def _links(a, a_group, b, b_group, group_word) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs per word and how often each is linked. Repeated ids of
        a group are merged first, so a long run of one sign stays small."""
        a_keys, a_times = np.unique(a_group << 32 | a, return_counts=True)
        b_keys, b_times = np.unique(b_group << 32 | b, return_counts=True)
        partners = np.bincount(b_keys >> 32, minlength=len(group_word))
        first = np.cumsum(partners) - partners
        a_groups = a_keys >> 32
        repeats = partners[a_groups]
        left = np.repeat(np.arange(len(a_keys)), repeats)
        right = np.repeat(first[a_groups], repeats) + _ranges(repeats)
        pair = (a_keys[left] & 0xFFFFFFFF) << 32 | (b_keys[right] & 0xFFFFFFFF)
        word, times = group_word[a_keys[left] >> 32], a_times[left] * b_times[right]
        order = np.lexsort((pair, word))
        pair, word, times = pair[order], word[order], times[order]
        new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (word[1:] != word[:-1])])) if len(pair) else order
        return pair[new], word[new], np.add.reduceat(times, new) if len(new) else times

    def _written(self, count: int, a, a_group, b, b_group, group_word) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3``."""
        side = np.concatenate([a_group * 2, b_group * 2 + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a, b])[order]
        last = np.append(side[1:] != side[:-1], True)[: len(side)]
        tokens = self.marked[ids + np.where(last, 1 + (side & 1), 0) * (len(self.marked) // 3)].tolist()
        upto = np.searchsorted(group_word[side >> 1], np.arange(count + 1)).tolist()
        return ["".join(tokens[first:after])[:-1] for first, after in zip(upto, upto[1:])]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


class _Known(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _new_words(texts: list[str], known: _Known) -> tuple[list[np.ndarray], list[str]]:
    """Each text's words as numbers of ``known``, which gains the new ones."""
    before = len(known)
    numbers = [np.array([known[word] for word in _WORDS.split(text)] if text else [], dtype=np.int64) for text in texts]
    return numbers, list(islice(known, before, None))


def _count_pairs(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each pair is linked."""
    known = _Known()
    pieces = text_pieces(batches, 0)
    texts: list[str] | None = []
    while texts is not None:
        # What is known about words: whether intact, and which of `pairs` they link.
        known.clear()
        intact, begins, counts = (np.zeros(0, dtype=kind) for kind in (bool, np.int64, np.int64))
        links, pairs, found = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        while len(known) < KNOWN_WORDS and (texts := next((texts for _, texts in pieces), None)) is not None:
            numbers, new = _new_words(texts, known)
            aligned = aligner.align(new, written=False)
            distinct, which = np.unique(np.concatenate([pairs, aligned.link_pair]), return_inverse=True)
            moved, which = which[: len(pairs)], which[len(pairs):]
            found = np.bincount(moved, weights=found, minlength=len(distinct)).astype(np.int64)
            links, pairs = np.concatenate([moved[links], which]), distinct
            more = np.bincount(aligned.link_word, minlength=len(new))
            begins = np.concatenate([begins, len(links) - len(which) + np.cumsum(more) - more])
            intact, counts = np.concatenate([intact, aligned.intact]), np.concatenate([counts, more])

            whole = [words for words in numbers if intact[words].all()]
            if whole and len(pairs):
                document, words = np.divmod(_distinct(np.repeat(np.arange(len(whole)), [len(words) for words in whole]) * len(known)
                                                      + np.concatenate(whole)), len(known))
                linked = links[np.repeat(begins[words], counts[words]) + _ranges(counts[words])]
                held = _distinct(np.repeat(document, counts[words]) * len(pairs) + linked) % len(pairs)
                found += np.bincount(held, minlength=len(pairs))
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[seen]), pa.array(found[seen])], names=["pair", "n"])


class PairCounts(NamedTuple):
    """An index of id pairs, and by number: in how many documents a pair is
    linked, and whether no pair with the same A id has more."""

    index: PairIndex
    counts: np.ndarray
    best: np.ndarray


def _summed(vectors: DataFrame) -> DataFrame:
    """Add up the count vectors of each block that a task reads."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(vector.as_buffer(), dtype="<i8")
                sums[block] = sums[block] + counts if block in sums else counts.copy()
        for block, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts.tobytes()], pa.binary()),
                                              pa.array([TaskContext.get().partitionId() % FAN_IN], pa.int32())],
                                             names=["block", "vector", "branch"])

    return vectors.select("block", "vector").mapInArrow(add, "block int, vector binary, branch int")


def _total_counts(found: DataFrame, index: PairIndex) -> np.ndarray:
    """Corpus-wide counts of an index's pairs: one dense vector per task that
    reads ``found`` (pair, n), summed block by block in a tree."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-len(index) // BLOCK) * BLOCK, dtype="<i8")
        for batch in batches:
            numbers = index.find(batch.column(0).to_numpy())
            inside = numbers >= 0
            np.add.at(counts, numbers[inside], batch.column(1).to_numpy()[inside])
        for block, vector in enumerate(counts.reshape(-1, BLOCK)):
            if vector.any():
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([vector.tobytes()], pa.binary()),
                                                  pa.array([TaskContext.get().partitionId() % FAN_IN], pa.int32())],
                                                 names=["block", "vector", "branch"])

    leaves = found.mapInArrow(vectors, "block int, vector binary, branch int")
    total = _summed(_summed(leaves.repartition("block", "branch")).repartition("block"))
    counts = np.zeros(-(-len(index) // BLOCK) * BLOCK, dtype=np.int64)
    for row in total.select("block", "vector").toLocalIterator():  # the size of one index at most
        counts[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.vector, dtype="<i8")
    return counts[: len(index)]


def pair_counts(docs: DataFrame, tokenizer_file: str, piece_file: str, path: str, text_col: str = "text",
                index_pairs: int = INDEX_PAIRS) -> Iterator[PairCounts]:
    """Document counts of all linked id pairs, in indexes of at most
    ``index_pairs`` pairs (or one A id's). Intermediate tables go below ``path``."""
    spark = docs.sparkSession
    tokenizer_json, piece_model = Path(tokenizer_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    (docs.select(text_col).mapInArrow(lambda batches: _count_pairs(batches, _aligner(tokenizer_json, piece_model)), "pair bigint, n bigint")
     .write.parquet(f"{path}/found"))
    found = spark.read.parquet(f"{path}/found")
    found.select("pair").distinct().write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    per_id = pairs.groupBy(F.shiftright("pair", 32).alias("a")).count().orderBy("a").collect()  # A's vocabulary at most
    first = size = 0
    for row, following in zip(per_id, [*per_id[1:], None]):
        size += row["count"]
        if following is None or size + following["count"] > index_pairs:
            inside = F.col("pair").between(first << 32, (row.a << 32) + 0xFFFFFFFF)
            index = PairIndex(pairs.where(inside).toArrow().column("pair").to_numpy())
            counts = _total_counts(found.where(inside), index)
            most = np.zeros(row.a - first + 1, dtype=np.int64)
            of_id = (index.keys >> 32) - first
            np.maximum.at(most, of_id, counts)
            yield PairCounts(index, counts, counts == most[of_id])
            first, size = row.a + 1, 0


def _looked_up(pairs: PairCounts, aligner: Aligner, out_col: str, earlier: bool) -> Callable[[pa.RecordBatch, list[str]], list[pa.Array]]:
    """The function that aligns texts and sums their links' counts, adding
    those that earlier indexes gave."""
    known = _Known()
    groups: list[str] = []
    numbers_of, intact = np.zeros((0, _NUMBERS), dtype=np.int64), np.zeros(0, dtype=bool)

    def compute(rows: pa.RecordBatch, texts: list[str]) -> list[pa.Array]:
        nonlocal numbers_of, intact
        if len(known) > KNOWN_WORDS:
            known.clear()
            groups.clear()
            numbers_of, intact = numbers_of[:0], intact[:0]
        words_of, new = _new_words(texts, known)
        aligned = aligner.align(new)
        at = pairs.index.find(aligned.link_pair)
        word, times, at = aligned.link_word[at >= 0], aligned.link_times[at >= 0], at[at >= 0]
        sums = np.zeros((len(new), 2), dtype=np.int64)
        np.add.at(sums[:, 0], word, times * pairs.best[at])
        np.add.at(sums[:, 1], word, times * pairs.counts[at])
        numbers_of = np.concatenate([numbers_of, np.column_stack([aligned.sizes, sums])])
        intact = np.concatenate([intact, aligned.intact])
        groups.extend(aligned.groups)

        numbers, written = np.zeros((len(texts), _NUMBERS), dtype=np.int64), [""] * len(texts)
        for i, words in enumerate(words_of):
            if len(words) and intact[words].all():
                numbers[i] = numbers_of[words].sum(axis=0)
                written[i] = ";".join([groups[word] for word in words.tolist()])
        if earlier:
            before = rows.column(rows.schema.get_field_index(out_col))
            numbers[:, 4] += before.field("n_best").to_numpy()
            numbers[:, 5] += before.field("count_sum").to_numpy()
        return [pa.StructArray.from_arrays([*(pa.array(column) for column in numbers.T), pa.array(written, pa.string())], names=ALIGNMENT.names)]

    return compute


def with_alignment(docs: DataFrame, tokenizer_file: str, piece_file: str, path: str, text_col: str = "text",
                   out_col: str = "alignment", index_pairs: int = INDEX_PAIRS) -> DataFrame:
    """Add a struct column: how many A and B tokens, groups and links a text
    has; ``n_best``, its links whose count is the highest of their A id;
    ``count_sum``, the sum of its links' counts; and the ``groups`` themselves
    as ``a1,a2|b1;a3|b2,b3``. Intermediate tables go below ``path``."""
    tokenizer_json, piece_model = Path(tokenizer_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    added = StructType([StructField(out_col, ALIGNMENT)])

    def look_up(docs: DataFrame, pairs: PairCounts, earlier: bool) -> DataFrame:
        return with_text_columns(docs, text_col, added,
                                 lambda: _looked_up(pairs, _aligner(tokenizer_json, piece_model), out_col, earlier))

    out = None
    for number, pairs in enumerate(pair_counts(docs, tokenizer_file, piece_file, f"{path}/counts", text_col, index_pairs)):
        if out is not None:  # one index at a time in a task's memory
            out.write.parquet(f"{path}/{number}")
            out = docs.sparkSession.read.parquet(f"{path}/{number}")
        out = look_up(docs if out is None else out, pairs, out is not None)
    if out is None:
        none = np.zeros(0, dtype=np.int64)
        out = look_up(docs, PairCounts(PairIndex(none), none, none), False)
    return out


def document_alignment(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None,
                       piece_file: str | None = None) -> DataFrame:
    """Align every document's tokens of two tokenizers: sizes, link counts and
    a digest of the groups, one row per document."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = with_alignment(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                             tokenizer_file or os.path.join(folder, "byte_bpe_50k.json"),
                             piece_file or os.path.join(folder, "piece_bpe_32k.model"), run_dir(spark, "token-alignment"))
    groups = F.col("alignment.groups")
    return aligned.select("doc_id", *[f"alignment.{name}" for name in ALIGNMENT.names[:-1]],
                          F.when(groups != "", F.sha2(groups.cast("binary"), 256)).otherwise("").alias("groups_sha256"))
