"""Report shaping: aggregation, detail projection, empty-report placeholder, row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.scalars import format_report_date
from ..schemas import DETAIL_COLUMNS, DETAIL_DATE_COLUMNS, SUMMARY_KEYS
from ..session import checkpoint_dir


def summarize_issues(ledger: DataFrame) -> DataFrame:
    """Row count and amount per carrier, currency, issue category and owner.

    Counts ledger rows, not distinct invoices: an invoice with several checks, errors or result
    types counts, and adds its amount, once per row. Null is a group of its own. The aggregate
    is combined map-side, so a dominant carrier does not overload one reducer.
    """
    return ledger.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount").cast("decimal(19,4)").alias("invoice_amount"),
    )


def summary_order() -> tuple[Column, ...]:
    """Row count descending, then carrier, currency, category and owner, nulls last."""
    return (F.col("invoice_count").desc(), *[F.col(k).asc_nulls_last() for k in SUMMARY_KEYS])


def order_summary(summary: DataFrame) -> DataFrame:
    """Largest groups first, then by the four keys; groups are distinct so the order is total."""
    return summary.orderBy(*summary_order())


def detail_order() -> tuple[Column, ...]:
    """Carrier, most days past due first, then invoice and message fields, nulls last."""
    return (
        F.col("carrier").asc_nulls_last(),
        F.col("days_past_due").desc_nulls_last(),
        F.col("invoice_id").asc_nulls_last(),
        F.col("check_number").asc_nulls_last(),
        F.col("issue_details").asc_nulls_last(),
        F.col("post_action").asc_nulls_last(),
    )


def order_detail(detail: DataFrame) -> DataFrame:
    """Carrier ascending, most days past due first, then invoice and message fields."""
    return detail.orderBy(*detail_order())


def project_detail(ledger: DataFrame) -> DataFrame:
    """The thirty detail-report columns in report order, dates as MM-dd-yyyy text."""
    return ledger.select(
        *[format_report_date(c).alias(c) if c in DETAIL_DATE_COLUMNS else c for c in DETAIL_COLUMNS]
    )


def with_empty_placeholder(report: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Append one 'No Records' row when ``report`` is empty; otherwise leave it unchanged.

    The emptiness test is a distributed aggregate, so nothing is collected to decide it: the
    largest hash of a row over every column, null exactly when there is no row. Depending on
    every column keeps the same columns alive as the report itself, so both branches read
    identical shuffles, which Spark runs once and reuses.
    """
    defaults = {
        "carrier": F.lit(config.placeholder_carrier),
        "forwarded_invoice_id": F.lit(""),
        "invoice_id": F.lit(""),
    }
    every = F.xxhash64(*[F.col(c) for c in report.columns])
    marker = report.agg(F.max(every).alias("_any")).where(F.col("_any").isNull())
    row = marker.select(
        *[
            defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in report.schema.fields
        ]
    )
    return report.unionByName(row)


def with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Each row with ``position``, its 1-based place in ``order``, computed without one task.

    The rows are range-sorted and checkpointed (so both passes below see the same partitions);
    the per-partition row counts, one small row per partition, give each partition's offset.
    A row's position is its partition offset plus its index inside the partition, taken from
    ``monotonically_increasing_id`` whose low 33 bits are that index.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_index", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), on="_part")
        .withColumn("position", (F.col("_offset") + F.col("_index") + F.lit(1)).cast("bigint"))
        .drop("_part", "_index", "_offset")
    )
