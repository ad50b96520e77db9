"""Splitting, byte-level BPE and packed token files against the tokenizer libraries."""

import base64
import os
import zlib

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orelytics.llm import byte_bpe, packed_ids
from orelytics.llm.splitting import split_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts with odd characters, blanks and repeats.
TEXTS = ["", None, " ", "it's  we'll\n\n o'clock 123abc!?", "a\0b\0", "ä" * 5000, "word " * 3000, "it's  we'll\n\n o'clock 123abc!?",
         "<|endoftext|> 😀　x"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab 'strevmld1!\n\té　\0", max_size=30), max_size=5))
def test_pieces_match_the_pattern(texts):
    assert split_texts(texts) == [regex.findall(PATTERN, text) for text in texts]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, text, "kept") for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_bpe_equals_library_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.with_decoded(byte_bpe.with_tokens(docs, path), path).collect()
    for row in rows:
        text = row["text"] or ""
        assert row["tokens"]["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode() and row["ids"] == "kept"
    at_once = byte_bpe.with_tokens(docs, path, decoded_col="decoded").collect()
    assert {r["doc_id"]: r["decoded"] for r in at_once} == {r["doc_id"]: r["decoded"] for r in rows}
    assert len(rows) == len(TEXTS) and byte_bpe.with_tokens(docs.limit(0), path).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 32), st.integers(0, 300), st.integers(0, 2 ** 32))
def test_packing_round_trip(bits, count, seed):
    ids = np.random.default_rng(seed).integers(0, 1 << bits, count).astype(np.uint32)
    data = packed_ids.pack(ids, bits)
    assert len(data) == -(-count * bits // 8) and (packed_ids.unpack(data, count, bits) == ids).all()


def test_token_files(spark, docs, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    packed_ids.write_token_files(docs.repartition(3), path, f"{scratch_dir}/tokens")
    found = packed_ids.block_checksums(packed_ids.read_blocks(spark, f"{scratch_dir}/tokens")).orderBy("id").collect()
    start = 0
    for row, text in zip(found, TEXTS, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_ids"], row["crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
