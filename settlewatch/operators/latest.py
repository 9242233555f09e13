"""Latest message per group, and precedence between an invoice's 824A result types.

A feed's surrogate id grows in load order, so the highest id in a group is its latest message
whatever the message times say. Every row carrying that id is kept: copies of one id stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config


def latest_per_key(df: DataFrame, keys: Sequence[str], id_col: str = "feed_id") -> DataFrame:
    """Every row whose ``id_col`` is the highest of its ``keys`` group; null keys form groups.

    Planned as a rank filter, which Spark turns into a map-side partial top-1 before the
    shuffle and a final top-1 after it: one read of the feed, and a hot key (one invoice
    resent thousands of times) is reduced in every map task instead of landing whole on one
    reducer.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(id_col).desc())
    return df.withColumn("_latest_rank", F.rank().over(w)).where("_latest_rank = 1").drop(
        "_latest_rank"
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the first by ``order``, each column ascending, nulls last.

    Rows equal in every ``order`` column are interchangeable here, so which one stays does not
    change the result. Planned, like ``latest_per_key``, as a top-1 filter reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_first_rank", F.row_number().over(w)).where("_first_rank = 1").drop(
        "_first_rank"
    )


def max_id_per_group(df: DataFrame, keys: Sequence[str], id_col: str = "feed_id") -> DataFrame:
    """One row per ``keys`` group (nulls being groups) with the group's highest id.

    A plain aggregate: partial maxima are combined map-side before the shuffle.
    """
    return df.groupBy(*keys).agg(F.max(id_col).alias(id_col))


def suppress_rejects(
    latest_types: DataFrame,
    invoice_col: str = "invoice_id",
    type_col: str = "result_type",
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Drop an invoice's Reject rows when it also has a row of any other type.

    Precedence, not recency: another type beats a reject even if it is older or null. Two
    non-reject types both stay, and an invoice with only rejects keeps them.
    """
    is_reject = F.coalesce(F.col(type_col) == F.lit(config.reject), F.lit(False))
    w = Window.partitionBy(invoice_col)
    has_other = F.max(F.when(is_reject, F.lit(0)).otherwise(F.lit(1))).over(w)
    return (
        latest_types.withColumn("_has_other", has_other)
        .where(~(is_reject & (F.col("_has_other") == 1)))
        .drop("_has_other")
    )


def conflicting_results(
    latest_types: DataFrame, invoice_col: str = "invoice_id", type_col: str = "result_type"
) -> DataFrame:
    """Invoices with more than one result-type group; a null type counts as a group."""
    return (
        latest_types.select(invoice_col, type_col)
        .distinct()
        .groupBy(invoice_col)
        .agg(F.count(F.lit(1)).alias("result_types"))
        .where(F.col("result_types") > 1)
    )
