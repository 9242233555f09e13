"""Prepare a text corpus for training: five stages from raw documents to token ids.

Each stage takes (spark, docs, source_dir), works on all that the stage before it kept and returns
a DataFrame; ``run`` writes each result as Parquet in the shared checkpoint folder and hands it on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.llm.boosted_trees import score_quality
from settlewatch.llm.jobs import read_table, read_vocabulary
from settlewatch.llm.line_runs import drop_repeated_runs
from settlewatch.llm.pieces import encode_pieces
from settlewatch.llm.simhash import near_duplicates
from settlewatch.llm.winnowing import contamination
from settlewatch.session import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, read_table(spark, source_dir, "labels"))
    rejected = scored.filter("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those of which nothing is left go."""
    cleaned = drop_repeated_runs(docs).filter("lines_dropped = 0 OR trim(text) <> ''")
    changed = F.col("lines_dropped") > 0
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat both id and text one stays.
    """
    copies = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    single = docs.dropDuplicates(["doc_id", "text"])
    return single.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = contamination(docs, read_table(spark, source_dir, "benchmark"))
    leaks = found.filter("n_hit > 0").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document under seeded merge dropout."""
    return encode_pieces(docs, read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
