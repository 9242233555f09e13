"""Publishing reports: full replacement of a table or folder, then reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_path(target: str) -> bool:
    """A target with a slash or a URI scheme is a folder; anything else is a catalog table."""
    return "/" in target or ":" in target


def write_replacing(df: DataFrame, target: str, headers: tuple[tuple[str, str], ...]) -> None:
    """Write ``df`` under its published headers, replacing whatever the target held."""
    out = df.select(*[F.col(name).alias(header) for name, header in headers])
    writer = out.write.mode("overwrite")
    if is_path(target):
        writer.parquet(target)
    else:
        writer.format("parquet").saveAsTable(target)


def read_published(
    spark: SparkSession, target: str, headers: tuple[tuple[str, str], ...]
) -> DataFrame:
    """Read a published report back under the engine's column names."""
    if is_path(target):
        df = spark.read.parquet(target)
    else:
        spark.catalog.refreshTable(target)
        df = spark.table(target)
    return df.select(*[F.col(f"`{header}`").alias(name) for name, header in headers])


def publish_report(
    df: DataFrame, target: str, headers: tuple[tuple[str, str], ...]
) -> DataFrame:
    """Replace ``target`` with the report rows and return what was stored.

    Writing twice leaves one copy. The stored row order is not promised.
    """
    write_replacing(df, target, headers)
    return read_published(df.sparkSession, target, headers)
