"""From raw documents to token ids, in five stages.

Each stage takes all documents that the stage before it kept and is written as
Parquet, so a failure costs no earlier stage::

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/corpus/tokens")

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.llm import byte_bpe, decontamination, jaccard_join, line_runs, quality_model
from orelytics.session import run_dir
from orelytics.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model.good_documents(docs, read_table(spark, base_dir, "labels"), run_dir(spark, "quality-statistics"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs."""
    return line_runs.documents_left(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return jaccard_join.one_per_class(docs, run_dir(spark, "near-duplicates"))


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.with_tokens(docs, rank_file, decoded_col="decoded")
    return encoded.select("doc_id", "lang", "source", F.col("tokens.ids").alias("token_ids"),
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", delete_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
