import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from orelytics.llm.length_packing import plan_slots
from orelytics.llm.sequence_packing import packed_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequences_of(histogram):
    """Number of sequences, after a look at every document's place."""
    size = len(histogram) - 1
    lengths = np.repeat(np.arange(size + 1), histogram)
    numbers = np.concatenate([np.arange(count) for count in histogram])
    sequence, offset = plan_slots(histogram).place(lengths, numbers)
    order = np.lexsort((offset, sequence))
    sequence, offset, lengths = sequence[order], offset[order], lengths[order]
    first = np.append(True, sequence[1:] != sequence[:-1])
    assert (offset == np.where(first, 0, np.append(0, (offset + lengths)[:-1]))).all()
    assert (offset + lengths <= size).all()
    return first.sum()


@pytest.mark.parametrize("shape,spare", [("short", 0.001), ("even", 0.01), ("skewed", 0.001)])
def test_plan_comes_close_to_full_sequences(shape, spare):
    draw = np.random.default_rng(1)
    lengths = {"short": draw.integers(1, 100, 20_000), "even": draw.integers(1, 257, 20_000),
               "skewed": np.clip(draw.lognormal(4, 1, 20_000).astype(int), 1, 256)}[shape]
    histogram = np.bincount(lengths, minlength=257)
    assert sequences_of(histogram) <= (1 + spare) * -(-lengths.sum() // 256) + 1


def test_plan_of_long_documents_only():
    assert sequences_of(np.bincount([700] * 90 + [600] * 40, minlength=1025)) == 130


def test_sequences_hold_every_text(spark, scratch_dir):
    # Made-up rows: repeated ids and texts, no text, texts of exactly, just under and far over a sequence, a clashing column.
    texts = [None, "", "ore", "ore", " a" * 31, " a" * 32, " a" * 33, " a" * 1000, "Zürich 鉄\n\n"] * 3
    docs = spark.createDataFrame([(i // 2, text, 7) for i, text in enumerate(texts)], "doc_id bigint, text string, part int").repartition(4)
    rows = packed_sequences(docs, TOKENIZER, f"{scratch_dir}/pieces", length=32).collect()
    model = Tokenizer.from_file(TOKENIZER)
    want = sorted((i // 2, tuple(model.encode(text or "", add_special_tokens=False).ids) + (2,)) for i, text in enumerate(texts))
    by_place = {}
    for r in rows:
        by_place.setdefault(r.sequence_id, []).append(r)
        assert r.length == len(r.ids) and (r.piece == 0 or r.length == 32)
    for held in by_place.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:i]) for i in range(len(held))]
        assert sum(r.length for r in held) <= 32
    whole = sorted((r.id, tuple(r.ids)) for r in rows if r.ids[-1] == 2 and r.piece == 0)
    assert whole == [pair for pair in want if len(pair[1]) <= 32]
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in want)


def test_no_documents(spark, scratch_dir):
    assert packed_sequences(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER, f"{scratch_dir}/pieces").collect() == []
