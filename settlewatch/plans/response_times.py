"""How fast carriers answer payment requests, over every invoice rather than only stuck ones.

An invoice's request is its latest 810 (highest feed id; the latest file time among copies of
that id). Its 824A and 824B answers are the earliest messages of each feed stored at or after
that request, so answers to an earlier, superseded request are not counted. Days are calendar
days between the two file times, as everywhere else in the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.latest import latest_per_key
from ..sources.scan import Sources


def requested_at(requests: DataFrame) -> DataFrame:
    """One row per invoice: the file time of its latest 810."""
    latest = latest_per_key(requests.where(F.col("invoice_id").isNotNull()), ["invoice_id"])
    return latest.groupBy("invoice_id").agg(F.max("file_created_at").alias("requested_at"))


def first_answer(feed: DataFrame, requests: DataFrame, name: str) -> DataFrame:
    """One row per invoice with an answer: the earliest ``feed`` time at or after the request.

    The feed is first reduced to its distinct (invoice, time) pairs, combined map-side, so an
    invoice resent many times joins with one row per file time.
    """
    times = feed.select("invoice_id", "file_created_at").distinct()
    return (
        times.join(requests, on="invoice_id")
        .where(F.col("file_created_at") >= F.col("requested_at"))
        .groupBy("invoice_id")
        .agg(F.min("file_created_at").alias(name))
    )


def response_days(sources: Sources) -> DataFrame:
    """Per requested invoice: carrier, request month and days to its first 824A and 824B."""
    requests = requested_at(sources.payment_requests)
    carriers = sources.invoices.select("invoice_id", "carrier").distinct()
    posts = first_answer(sources.post_confirmations, requests, "post_at")
    closes = first_answer(sources.close_confirmations, requests, "close_at")
    return (
        requests.join(carriers, on="invoice_id", how="left")
        .join(posts, on="invoice_id", how="left")
        .join(closes, on="invoice_id", how="left")
        .select(
            "invoice_id",
            "carrier",
            F.date_trunc("month", "requested_at").cast("date").alias("request_month"),
            F.datediff("post_at", "requested_at").alias("post_days"),
            F.datediff("close_at", "requested_at").alias("close_days"),
        )
    )


def _percentile(column: str, share: float) -> Column:
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})").cast("int")


def carrier_response_times(sources: Sources) -> DataFrame:
    """Per carrier and request month: invoices, how many were answered, and how fast.

    Median and 90th percentile are exact: the smallest number of days with at least that share of
    values at or below it. The aggregate combines map-side and keeps one count per distinct number of
    days, so its memory doesn't grow with the invoices of a carrier.
    """
    days = response_days(sources)
    return days.groupBy("carrier", "request_month").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count("post_days").alias("post_answered"),
        _percentile("post_days", 0.5).alias("post_days_median"),
        _percentile("post_days", 0.9).alias("post_days_p90"),
        F.count("close_days").alias("close_answered"),
        _percentile("close_days", 0.5).alias("close_days_median"),
        _percentile("close_days", 0.9).alias("close_days_p90"),
    )
