"""Follow-up lists: what the reports leave out, and what has to be repaired or asked for.

Whatever is only tested for existence is reduced to its distinct keys first, map-side, so a hot
invoice or a shared bill never multiplies rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.scalars import age_in_days
from ..operators.latest import latest_per_key
from ..operators.updates import drop_in_grace
from ..schemas import MONEY
from ..sources.scan import Sources
from .ledger import initial_ledger
from .scope import forwarded_past_due, open_past_due

INVOICE_FIELDS = ("invoice_id", "carrier", "currency", "amount")


def _marked(df: DataFrame, marker: str, *keys: str) -> DataFrame:
    """The distinct ``keys`` of ``df`` with a true column ``marker``, to tell matches in a left join."""
    return df.select(*keys).distinct().withColumn(marker, F.lit(True))


def past_due_coverage(sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every open, past-due invoice with the reason why the reports show it or leave it out."""
    ledger = drop_in_grace(initial_ledger(sources, as_of, config), config)
    aged = F.coalesce(F.bool_or(F.col("days_since_forwarded") > config.report_age_days), F.lit(False))
    coverage = (
        F.when(F.col("_forwarded").isNull(), "never forwarded")
        .when(F.col("_aged").isNull(), "in grace")
        .when(~F.col("_aged"), "recently forwarded")
        .otherwise("reported")
    )
    return (
        open_past_due(sources.invoices, as_of, config)
        .join(_marked(sources.payment_requests, "_forwarded", "invoice_id"), "invoice_id", "left")
        .join(ledger.groupBy("invoice_id").agg(aged.alias("_aged")), "invoice_id", "left")
        .select(*INVOICE_FIELDS, age_in_days("due_at", as_of).alias("days_past_due"), coverage.alias("coverage"))
    )


def accounting_gaps(sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Forwarded, past-due invoices without a complete accounting chain, and the link that is missing.

    Each path is followed as far as it goes. Where an invoice's paths break at different links, the
    one that gets farthest counts.
    """
    copies = sources.invoice_master.where(F.col("env_type") == config.payment_env)
    links = {
        "invoice node": sources.invoice_ext.select("invoice_id", "node_id"),
        "payment copy": copies.select("master_node_id", "node_id"),
        "copy id": sources.invoice_ext.select("node_id", "invoice_id"),
        "payer detail": sources.payer_details.select("invoice_id", "bill_id"),
        "freight bill": sources.freight_bills.select("bill_id", F.col("bill_id").alias("billed")),
        "cost allocation": sources.cost_allocations.select("bill_id", F.col("bill_id").alias("allocated")),
    }
    paths = forwarded_past_due(sources, as_of, config).select(*INVOICE_FIELDS).distinct()
    paths = paths.withColumns({"_at": F.col("invoice_id"), "_links": F.lit(0)})
    for link in links.values():
        step = link.toDF("_at", "_next").distinct().withColumn("_found", F.lit(1))
        reached = F.col("_links") + F.coalesce("_found", F.lit(0))
        paths = paths.join(step, "_at", "left").select(
            *INVOICE_FIELDS, F.col("_next").alias("_at"), reached.alias("_links")
        )
    names = F.array(*map(F.lit, links))
    farthest = paths.groupBy(*INVOICE_FIELDS).agg(F.max("_links").alias("_links"))
    return farthest.where(F.col("_links") < len(links)).select(
        *INVOICE_FIELDS, F.get(names, F.col("_links")).alias("missing_link")
    )


def payment_reconciliation(sources: Sources) -> DataFrame:
    """Paid against invoiced amount, over all checks of each invoice that has payments.

    A check sent again counts once, with its latest message. Sums are given only where every
    payment has an amount in the invoice's currency.
    """
    payments = sources.close_confirmations.where(F.col("invoice_id").isNotNull())
    payments = latest_per_key(payments, ["invoice_id", "check_number"])
    payments = payments.select("invoice_id", "check_number", "paid_amount", "paid_currency").distinct()
    incomplete = F.col("paid_amount").isNull() | F.col("paid_currency").isNull()
    paid = payments.groupBy("invoice_id").agg(
        F.count_distinct(F.struct("check_number")).alias("check_count"),
        F.sum("paid_amount").alias("_sum"),
        F.bool_or(incomplete).alias("_incomplete"),
        F.min("paid_currency").alias("_first"),
        F.max("paid_currency").alias("_last"),
    )
    gap = F.col("_sum") - F.col("amount")
    outcome = (
        F.when(F.col("amount").isNull() | F.col("currency").isNull() | F.col("_incomplete"), "unknown")
        .when((F.col("_first") != F.col("currency")) | (F.col("_last") != F.col("currency")), "other currency")
        .when(F.abs(gap) < F.lit("0.01").cast(MONEY), "settled")
        .when(gap < 0, "short")
        .otherwise("over")
    )
    summed = F.col("outcome").isin("settled", "short", "over")
    return (
        sources.invoices.select(*INVOICE_FIELDS)
        .join(paid, "invoice_id")
        .withColumn("outcome", outcome)
        .select(
            *INVOICE_FIELDS,
            "check_count",
            F.when(summed, F.col("_sum")).cast(MONEY).alias("paid_amount"),
            F.when(summed, gap).cast(MONEY).alias("difference"),
            "outcome",
        )
    )


def unmatched_messages(sources: Sources) -> DataFrame:
    """Messages and payment errors that no report can show, counted per file, invoice id and problem."""
    feeds = ("payment_requests", "post_confirmations", "close_confirmations", "payment_errors")
    rows = None
    for name in feeds:
        part = getattr(sources, name).select(F.lit(name).alias("source"), "file_name", "invoice_id")
        rows = part if rows is None else rows.unionByName(part)
    problem = (
        F.when(F.col("invoice_id").isNull(), "no invoice id")
        .when(F.col("_known").isNull(), "unknown invoice")
        .when(F.col("source").isin(*feeds[1:3]) & F.col("_forwarded").isNull(), "never forwarded")
        .when((F.col("source") == feeds[3]) & F.col("_filed").isNull(), "unknown file")
    )
    return (
        rows.groupBy("source", "file_name", "invoice_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .join(_marked(sources.invoices, "_known", "invoice_id"), "invoice_id", "left")
        .join(_marked(sources.payment_requests, "_forwarded", "invoice_id"), "invoice_id", "left")
        .join(_marked(sources.close_confirmations, "_filed", "invoice_id", "file_name"), ["invoice_id", "file_name"], "left")
        .select("source", "file_name", "invoice_id", problem.alias("problem"), "row_count")
        .where(F.col("problem").isNotNull())
    )
