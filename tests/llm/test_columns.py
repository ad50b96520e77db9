"""Operators leave users' columns alone, whatever these are called."""

import pytest

from orelytics.llm import decontamination, line_runs, quality_rules, repeated_passages

TEXT = "\n".join(f"a made-up line with the number {i} in it" for i in range(12))


@pytest.mark.parametrize("operator,names", [
    (repeated_passages.remove_repeated_passages, ["_id", "_own_anchors", "_own_windows", "_result"]),
    (line_runs.remove_repeated_lines, ["_id", "_key", "_text_key", "_firsts", "_left"]),
    (quality_rules.with_statistics, ["_words"]),
    (lambda docs: decontamination.without_leaks(docs, docs.sparkSession.createDataFrame([(1, "quite another text of some words")], "item_id int, text string")),
     ["_leaks"]),
], ids=["passages", "lines", "rules", "leaks"])
def test_columns_with_internal_names_stay(spark, operator, names):
    columns = ", ".join(f"{name} int" for name in names)
    docs = spark.createDataFrame([(i, TEXT, *range(i, i + len(names))) for i in range(3)], f"doc_id int, text string, {columns}")
    plain = operator(docs.select("doc_id", "text")).columns
    got = operator(docs)
    assert set(got.columns) == {*plain, *names}
    assert {(r.doc_id, *(r[name] for name in names)) for r in got.collect()} == {(i, *range(i, i + len(names))) for i in range(3)}
