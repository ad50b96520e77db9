import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orelytics.llm.packed_ids import byte_letters
from orelytics.llm.pair_index import PairIndex
from orelytics.llm.token_alignment import with_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Made-up texts: runs of blanks, control strings, rare scripts, a long run of one sign, U+2581 (which B takes for a space).
TEXTS = ["The cat sat on the mat, and the cat slept.", "the cat's  three\n\n kittens\t", None, "", " ", "a ", "\n x", "naïve façade Ａ 鉄鉱石 ок",
         "half▁way house", "<|endoftext|> <s> </s> <0x41>", "=" * 5000 + " end", "the cat", "the cat", "word " * 3000, "x\x00y\x1c z\r\n"]


def plainly_aligned(texts):
    """Both tokenizers on whole texts, tokens walked one by one."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    letters = {chr(letter): byte for byte, letter in byte_letters().items()}
    documents, counts = [], Counter()
    for text in texts:
        encoding, b_ids = a_model.encode(" " + (text or ""), add_special_tokens=False), b_model.encode(text or "")
        a = [(i, bytes(letters.get(c, ord(c) & 255) for c in token)) for i, token in zip(encoding.ids, encoding.tokens)]
        b = [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
             for i in b_ids]
        groups = []
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            left, right, done = [], [], [0, 0]
            while a or b:
                side = 0 if done[0] <= done[1] else 1
                token, data = (a, b)[side].pop(0)
                (left, right)[side].append(token)
                done[side] += len(data)
                if done[0] == done[1]:
                    groups.append((left, right))
                    left, right = [], []
        documents.append(groups)
        counts.update({(x, y) for left, right in groups for x in left for y in right})
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    for groups in documents:
        links = [(x, y) for left, right in groups for x in left for y in right]
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
               sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links),
               ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))


def test_alignment_equals_token_by_token(spark, scratch_dir):
    docs = spark.createDataFrame([(i, text, f"p{i}") for i, text in enumerate(TEXTS)], "doc_id int, text string, pair string").repartition(3)
    want = dict(enumerate(plainly_aligned(TEXTS)))
    assert sum(numbers[0] == 0 for numbers in want.values()) == 3
    for index_pairs in (1 << 20, 40):  # one index, and many small ones
        rows = with_alignment(docs, *FILES, f"{scratch_dir}/{index_pairs}", index_pairs=index_pairs).collect()
        assert {r.doc_id: tuple(r.alignment) for r in rows} == want
        assert all(r.pair == f"p{r.doc_id}" for r in rows)


def test_alignment_of_no_documents(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert with_alignment(empty, *FILES, scratch_dir).collect() == []


def test_pair_index_is_minimal_and_exact():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 60, 50_000))
    index = PairIndex(keys[::2])
    assert sorted(index.find(keys[::2])) == list(range(len(index)))
    assert (index.find(keys[1::2]) == -1).all()
    assert len(index.words) * 64 < 5 * len(index)  # bits
    assert len(PairIndex(keys[:0]).find(keys[:3])) == 3
