"""The text operators applied to the tables of a source folder: each job takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosted_trees import score_quality
from .collocations import collocations
from .divergence import source_divergence
from .fertility import fertility_rules
from .license_scan import scan_licenses
from .line_runs import drop_repeated_runs
from .page_text import extract_main_text
from .pieces import encode_pieces
from .repeated_bytes import remove_repeated_bytes
from .secret_scan import KINDS, find_secrets, span_text
from .simhash import near_duplicates
from .winnowing import contamination


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_vocabulary(path: str | None = None, default: str = "piece_bpe_32k.model") -> bytes:
    """A tokenizer file; without a path, the file ``default`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), "rb") as file:
        return file.read()


def _held_out() -> Column:
    """One document in three, by its id, is kept from the quality classifier for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def encoded_documents(
    spark: SparkSession, source_dir: str, vocabulary: str | None = None, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """SentencePiece ids of every document under merge dropout, with a check that they decode to its text."""
    return encode_pieces(read_table(spark, source_dir, "documents"), read_vocabulary(vocabulary), dropout=dropout, seed=seed)


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages of 50 words or more, in whole lines, that occur earlier."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(documents)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score; documents marked ``held_out`` took no part in the fitting."""
    documents, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    scored = score_quality(documents, labels, learn_from=~F.expr("crc32(CAST(id AS string)) % 3 = 1"))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words that lie in ten-word passages of the benchmark, and the items they come from."""
    found = contamination(*(read_table(spark, source_dir, t) for t in ("documents", "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_fit(
    spark: SparkSession, source_dir: str, vocabulary: str | None = None, byte_vocabulary: str | None = None
) -> DataFrame:
    """Every document's word, symbol and repetition counts and whether to keep it.

    Kept are documents that have 20 words, repeat at most 30% of them, and fit both vocabularies.
    """
    vocabularies = read_vocabulary(vocabulary), read_vocabulary(byte_vocabulary, "byte_bpe_multi_50k.tiktoken")
    found = fertility_rules(read_table(spark, source_dir, "documents"), *vocabularies, language_column="lang")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rated = found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("fits"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rated.select("doc_id", *counts, "base_failed", "kept", "script", "chars_per_piece", "byte_share", "entropy")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the pattern spans and all spans."""
    found = find_secrets(read_table(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(span_text(F.col("patterns")), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("patterns", "entropic"))).alias("spans"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's license notices."""
    return scan_licenses(read_table(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every web page's main text and its length in code points."""
    found = extract_main_text(read_table(spark, source_dir, "pages"), ("page_id", "url"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def removed_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size, what its repeats of 50 bytes or more from earlier documents take, and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, source_dir, "documents"))
    taken = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("bigint"), lambda a, n: a + n)
    return found.select(
        "doc_id",
        (F.octet_length("kept") + taken).alias("n_bytes"),
        taken.alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vocabulary_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every source of documents, how far its vocabulary lies from that of other sources, and its typical terms."""
    return source_divergence(read_table(spark, source_dir, "documents"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations(read_table(spark, source_dir, "documents"))
