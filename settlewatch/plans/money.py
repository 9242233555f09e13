"""Lists about money: what is still owed, what was billed twice and what rejects led to.

An invoice in a resend loop or an invoice number that a carrier uses for everything can hold a large
share of the rows. Groups are therefore aggregated map-side and joined back, never gathered in one task.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.canonical import canonical_spellings, canonicalize
from ..operators.joins import accounting_lookup
from ..operators.updates import accounting_fields
from ..schemas import MONEY
from ..sources.scan import Sources
from .follow_up import payment_reconciliation

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def month_end_accruals(sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """What is owed on open invoices, less confirmed payments, per company code, business unit and currency.

    Every open invoice counts once, due or not. One without a complete accounting chain has '' as company
    code and business unit. Payments that can't be compared with the amount don't lower it; such invoices
    are counted as unclear.
    """
    status = canonicalize("status", canonical_spellings(config)["invoices.status"])
    invoices = sources.invoices.where(status == config.open_status)
    paid = payment_reconciliation(dataclasses.replace(sources, invoices=invoices))
    chains = accounting_lookup(
        sources.invoice_ext,
        sources.invoice_master,
        sources.payer_details,
        sources.freight_bills,
        sources.cost_allocations,
        invoice_ids=invoices,
        config=config,
        first_per_bill=True,
    )
    units = accounting_fields(chains, config).select("invoice_id", "company_code", "business_unit", F.lit(True).alias("_chain"))
    owed = F.col("amount") - F.coalesce("paid_amount", F.lit(0).cast(MONEY))
    overdue = F.col("due_at") < F.lit(as_of).cast("timestamp_ntz")
    unclear = F.col("amount").isNull() | F.coalesce(F.col("outcome").isin("unknown", "other currency"), F.lit(False))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)

    return (
        invoices.select("invoice_id", "currency", "amount", "due_at")
        .join(paid.select("invoice_id", "paid_amount", "outcome"), "invoice_id", "left")
        .join(units, "invoice_id", "left")
        .withColumns({c: F.when(F.col("_chain"), F.col(c)).otherwise("") for c in ("company_code", "business_unit")})
        .groupBy("company_code", "business_unit", "currency")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            total(owed).alias("owed_amount"),
            total(F.when(overdue, owed)).alias("overdue_amount"),
            F.count_if(unclear).alias("unclear_count"),
        )
    )


def double_billed_invoices(sources: Sources) -> DataFrame:
    """Invoices that share carrier and the carrier's own invoice number with another, and which were paid.

    Cancelled invoices and credit notes are left out. Trailing blanks and the case of A to Z don't matter;
    a null or blank carrier or number matches nothing.
    """
    same = {f"_{c}": F.translate(F.rtrim(c), UPPER, LOWER) for c in ("carrier", "invoice_key")}
    billed = sources.invoices.where(
        F.coalesce(F.lower(F.rtrim("status")) != "cancelled", F.lit(True))
        & F.coalesce(F.col("amount") >= 0, F.lit(True))
    ).withColumns(same)
    billed = billed.where(" AND ".join(f"{c} <> ''" for c in same))
    confirmed = sources.close_confirmations.select("invoice_id").distinct().withColumn("_paid", F.lit(True))
    billed = billed.join(confirmed, "invoice_id", "left").withColumn("paid", F.col("_paid").isNotNull())
    groups = billed.groupBy(*same).agg(
        F.min("invoice_id").alias("group_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.count_if("paid").alias("group_paid"),
    )
    return billed.join(groups.where("group_size > 1"), list(same)).select(
        "invoice_id", "group_id", "carrier", "invoice_key", "status", "amount", "currency", "paid", "group_size", "group_paid"
    )


def _next_events(events: DataFrame) -> DataFrame:
    """For each ``invoice_id`` and time ``at``, the first accept and the first request after it.

    Later events of the same hour are found within that hour, others among the first ones of each hour, so
    that no task holds all events of a busy invoice.
    """
    kinds = ("accepted", "requested")
    moments = events.groupBy("invoice_id", "at").agg(*[F.max(k).alias(k) for k in kinds])
    moments = moments.withColumn("hour", F.date_trunc("hour", "at"))

    def first_later(df: DataFrame, keys: list[str], order: str, name: str) -> DataFrame:
        later = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({f"{k}_{name}": F.min(k).over(later) for k in kinds})

    hours = moments.groupBy("invoice_id", "hour").agg(*[F.min(k).alias(k) for k in kinds])
    hours = first_later(hours, ["invoice_id"], "hour", "after").drop(*kinds)
    within = first_later(moments, ["invoice_id", "hour"], "at", "within")
    return within.join(hours, ["invoice_id", "hour"]).select(
        "invoice_id", "at", *[F.coalesce(f"{k}_within", f"{k}_after").alias(k) for k in kinds]
    )


def reject_outcomes(sources: Sources, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per reject reason, how many rejects were later accepted, with or without a resend, and how fast.

    Messages stored twice count once. A resend counts for an accept if it isn't later than the accept.
    """
    known = F.col("invoice_id").isNotNull() & F.col("file_created_at").isNotNull()
    posts = sources.post_confirmations.where(known)
    rejects = (
        posts.where(F.col("result_type") == config.reject)
        .distinct()
        .groupBy("invoice_id", F.col("file_created_at").alias("at"), F.col("error_message").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    never, at = F.lit(None).cast("timestamp_ntz"), F.col("file_created_at")
    accepted = F.when(F.col("result_type") == config.accept, at)
    events = posts.select("invoice_id", at.alias("at"), accepted.alias("accepted"), never.alias("requested")).unionAll(
        sources.payment_requests.where(known).select("invoice_id", at.alias("at"), never, at)
    )
    outcome = (
        F.when(F.col("requested") <= F.col("accepted"), "accepted_after_resend")
        .when(F.col("accepted").isNotNull(), "accepted_without_resend")
        .when(F.col("requested").isNotNull(), "resent_not_accepted")
        .otherwise("not_resent")
    )
    outcomes = ("accepted_after_resend", "accepted_without_resend", "resent_not_accepted", "not_resent")
    days = F.date_diff(F.to_date("accepted"), F.to_date("at"))
    return (
        rejects.join(_next_events(events), ["invoice_id", "at"])
        .select("invoice_id", "reason", "n", outcome.alias("outcome"), days.alias("days"))
        .groupBy("reason")
        .agg(
            F.count_distinct("invoice_id").alias("invoices"),
            F.sum("n").alias("rejections"),
            *[F.sum(F.when(F.col("outcome") == o, F.col("n")).otherwise(0)).alias(o) for o in outcomes],
            F.percentile("days", 0.5, F.col("n")).alias("median_days"),
        )
    )
