"""Passage, line and document deduplication and leak search against brute force."""

import random
import re
from collections import Counter

import pytest

from orelytics.llm import decontamination, jaccard_join, line_runs, repeated_passages

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, _id string"


def _corpus() -> list[tuple[int, str | None, str]]:
    """Made-up texts: shared passages, near and exact copies, NULL, empty and long ones."""
    rng = random.Random(5)
    prose = lambda n: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    base, shared = prose(300), prose(60)
    near = [" ".join("x" if rng.random() < 0.01 else word for word in base.split()) for _ in range(12)]
    texts = [base, base, *near, f"{prose(40)} {shared} {prose(20)}", f"{shared}\n{prose(90)}", None, "", " \n ", "two words", "two words",
             "again " * 80, prose(4000), f"{prose(50)}\n{prose(50)}"]
    return [(i, text, "kept") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _corpus()


def test_repeated_passages(spark, rows):
    words = {i: re.findall(WORD, text or "") for i, text, _ in rows}
    windows = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA.replace("_id string", "extra string"))).collect()
    assert len(found) == len(rows)
    for row in found:
        own = words[row["doc_id"]]
        gone = {k + j for k in range(len(own) - 34) if windows[tuple(own[k:k + 35])] > 1 for j in range(35)}
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone)) and row["extra"] == "kept"
        assert row["kept_text"] == " ".join(word for k, word in enumerate(own) if k not in gone)


def test_repeated_line_runs(spark):
    long, other = "a line of more than twenty-five letters", "another line with quite enough letters"
    texts = [f"{long}\n}}\nend", f"new\n{long}\n}}\n{other}", f"}}\nfresh\n{other}", long, None, "", f"{long}\nshort"]
    found = {row["doc_id"]: row for row in line_runs.remove_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    # The brace goes only where it follows the repeated line.
    assert [found[i]["text"] for i in range(7)] == [texts[0], f"new\n{other}", "}\nfresh", "", None, "", "short"]
    assert [found[i]["n_removed_lines"] for i in range(7)] == [0, 2, 1, 1, 0, 0, 1]
    plan = line_runs.remove_repeated_lines(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_repeated_line_runs_of_any_length(spark):
    rng = random.Random(9)
    footer, tail = ["ten letter", "of a foote", "r in three"], ["a line of thirty letters in all", "one", "two"]
    docs = [[f"own {i}", *footer, f"{i} end"] for i in range(3)] + [[f"other {i}", *tail, f"{i} last"] for i in range(2)]
    docs += [[rng.choice(["", "}", "seven..", "twelve chars", "a line of more than twenty-five"]) for _ in range(rng.randint(1, 14))]
             for _ in range(60)]
    found = line_runs.remove_repeated_lines(spark.createDataFrame(
        [(i, "\n".join(lines)) for i, lines in enumerate(docs)], "doc_id long, text string")).collect()
    seen, expected = set(), {}
    for i, lines in enumerate(docs):
        gone = set()
        for first in range(len(lines)):
            for after in range(first + 1, len(lines) + 1):
                run = tuple(lines[first:after])
                if sum(map(len, run)) >= 25:
                    gone |= set(range(first, after)) if run in seen else set()
                    seen.add(run)
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    assert [expected[i] for i in (1, 4)] == ["own 1\n1 end", "other 1\n1 last"]
    assert {row["doc_id"]: row["text"] for row in found} == expected


def test_near_duplicates(spark, rows, scratch_dir):
    sets = {}
    for i, text, _ in rows:
        words = re.findall(WORD, text or "")
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    alike = {i: {j for j in sets if j != i and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sorted(sets):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := alike[todo.pop()] - seen)
            seen |= new
        classes[i] = min(seen)
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/near").collect()
    assert {row["doc_id"]: (row["class_id"], row["n_links"]) for row in found} == {i: (classes[i], len(alike[i])) for i in sets}


def test_leaks(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randint(0, 900)}" for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate((5, 9, 16, 40, 59, 200))] + [(6, None), (7, "too short"), (8, "")]
    docs = [(i, f"{prose(30)} {text} {prose(10)}" if text else text) for i, text in items] + [(20, prose(500)), (21, ""), (22, None)]
    changed = items[4][1].split()
    changed[3] = "changed"
    docs.append((23, f"{prose(7)}\n{' '.join(changed)}"))
    found = decontamination.with_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row["doc_id"], leak["item_id"], leak["first_word"]) for row in found for leak in row["leaks"]} == {
        *((i, i, 30) for i in (*range(6), 7)), (23, 4, 7)}


def test_text_like_an_item_only_by_its_fingerprint_is_kept(spark):
    """Made-up phrases without a common shingle, whose fingerprints differ in two bits at most."""
    docs = [(1, "door soon fuel sort bolt dark"), (2, "soon pipe hand push dark coal")]
    left = decontamination.without_leaks(spark.createDataFrame(docs[:1], "doc_id long, text string"),
                                         spark.createDataFrame(docs[1:], "item_id long, text string"))
    assert [tuple(row) for row in left.collect()] == docs[:1]


def test_leak_report_leaves_out_items_near_by_chance(spark, scratch_dir):
    """The same made-up phrases: the text holds one item and is like the other only by its fingerprint."""
    texts = [(1, "door soon fuel sort bolt dark"), (2, "soon pipe hand push dark coal")]
    spark.createDataFrame(texts[:1], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(texts, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert [tuple(row) for row in decontamination.document_leaks(spark, scratch_dir).collect()] == [(1, 1, 0, 6, 1.0)]


@pytest.mark.parametrize("n_words", [32, 50, 64])
def test_leaks_with_one_word_changed(spark, n_words):
    rng = random.Random(n_words)
    prose = lambda n: [f"w{rng.randint(0, 900)}" for _ in range(n)]
    item = prose(n_words)
    docs = {place: prose(20) + [*item[:place], "new", *item[place + 1:]] + prose(20) for place in range(n_words)}
    found = decontamination.with_leaks(spark.createDataFrame([(i, " ".join(words)) for i, words in docs.items()], "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()

    shingles = lambda words: {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    weigh = lambda found: sum(len("".join(shingle)) for shingle in found)
    alike = lambda one, other: weigh(one & other) / weigh(one | other)
    best = {i: max(alike(shingles(item), shingles(words[max(0, k):k + n_words])) for k in range(5 - n_words, len(words) - 4))
            for i, words in docs.items()}
    assert best[0] >= 0.8 and best[n_words - 1] >= 0.8
    assert {row["doc_id"]: [(leak["first_word"], leak["similarity"]) for leak in row["leaks"]] for row in found} == {
        i: [(20, similarity)] if similarity >= 0.8 else [] for i, similarity in best.items()}


def test_leaks_with_random_edits(spark):
    """Made-up items of words of very uneven length, copied with words changed, added, dropped and cut off."""
    rng = random.Random(17)
    prose = lambda n: [rng.choice("abcdefgh") * rng.choice((1, 2, 3, 9, 30)) + str(rng.randint(0, 99)) for _ in range(n)]
    items = {i: prose(rng.randint(5, 70)) for i in range(150)}
    docs = {}
    for i, words in items.items():
        copy = list(words)
        for _ in range(rng.randint(0, 3)):
            place = rng.randrange(len(copy))
            copy[place:place + rng.randint(0, 1)] = prose(rng.randint(0, 1))
        docs[i] = rng.choice((prose(9), [])) + copy[rng.choice((0, 0, 2)):] + rng.choice((prose(9), []))
    found = decontamination.with_leaks(spark.createDataFrame([(i, " ".join(words)) for i, words in docs.items()], "doc_id long, text string"),
                                       spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")).collect()

    shingles = lambda words: {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    weigh = lambda found: sum(len("".join(shingle)) for shingle in found)
    expected = set()
    for i, item in items.items():
        own, words = shingles(item), docs[i]
        stretches = [shingles(words[max(0, k):max(0, k + len(item))]) for k in range(5 - len(item), len(words) - 4)]
        expected |= {(i, i)} if any(own & one and weigh(own & one) >= 0.8 * weigh(own | one) for one in stretches) else set()
    assert 50 < len(expected) < 140
    assert {(row["doc_id"], leak["item_id"]) for row in found for leak in row["leaks"]} == expected
