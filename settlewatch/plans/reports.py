"""The three published reports and the job that publishes them together."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..operators.reporting import (
    detail_order,
    summary_order,
    project_detail,
    summarize_issues,
    with_empty_placeholder,
)
from ..operators.validation import where_valid
from ..schemas import DETAIL_HEADERS, SUMMARY_HEADERS
from ..session import checkpoint_dir
from ..sources.scan import Sources
from ..sources.sinks import read_published, write_replacing
from .ledger import issue_ledger


def aged_issues(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rows forwarded strictly more than the report age ago (unknown age excluded).

    Fails if any ledger row, aged or not, breaks a declared limit.
    """
    return where_valid(ledger, f"days_since_forwarded > {config.report_age_days}")


def issues_for_owner(ledger: DataFrame, owner: str) -> DataFrame:
    """Rows routed to ``owner``; owners are canonical, a null owner never matches.

    Fails if any ledger row, of whatever owner, breaks a declared limit.
    """
    quoted = owner.replace("\\", "\\\\").replace("'", "\\'")
    return where_valid(ledger, f"issue_owner = '{quoted}'")


def summary_report(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Aged rows counted and summed per carrier, currency, category and owner, largest first.

    Owners other than provider and customer appear here though in no detail report.
    """
    return summarize_issues(aged_issues(ledger, config)).orderBy(*summary_order())


def detail_report(ledger: DataFrame, owner: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Aged rows of one owner in report columns and order, or one 'No Records' row."""
    rows = project_detail(aged_issues(issues_for_owner(ledger, owner), config))
    return with_empty_placeholder(rows, config).orderBy(*detail_order())


def customer_report(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Detail report of the rows the customer has to act on."""
    return detail_report(ledger, config.customer, config)


def provider_report(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Detail report of the rows the provider has to act on."""
    return detail_report(ledger, config.provider, config)


@dataclass(frozen=True)
class ReportTargets:
    """Where the three reports go: catalog table names, or folders (any name with a slash)."""

    summary: str
    customer_detail: str
    provider_detail: str

    @classmethod
    def under(cls, folder: str) -> ReportTargets:
        """The three reports as folders ``summary``, ``customer_detail``, ``provider_detail``."""
        root = folder.rstrip("/")
        return cls(f"{root}/summary", f"{root}/customer_detail", f"{root}/provider_detail")


def default_targets(spark: SparkSession) -> ReportTargets:
    """Report folders under the session's warehouse location.

    Folders are replaced by path, so a rerun overwrites them whether or not the session's
    catalog remembers an earlier run.
    """
    return ReportTargets.under(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/reports")


def publish_closed_loop_reports(
    spark: SparkSession,
    sources: Sources,
    as_of: _dt.date,
    targets: ReportTargets | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the ledger once for ``as_of`` and replace the three report tables.

    The ledger is checkpointed to the session's shared checkpoint folder: that action
    evaluates every validation check, so a bad row fails the job before the first write, and it
    cuts the lineage the three writes share (a lost executor recomputes from the checkpoint,
    not from the feeds). Returns one row per written table with the rows it holds.
    """
    targets = targets or default_targets(spark)
    checkpoint_dir(spark)
    ledger = issue_ledger(sources, as_of, config, validate=True).checkpoint(eager=True)
    plan = (
        ("summary", targets.summary, summary_report(ledger, config), SUMMARY_HEADERS),
        ("customer_detail", targets.customer_detail, customer_report(ledger, config), DETAIL_HEADERS),
        ("provider_detail", targets.provider_detail, provider_report(ledger, config), DETAIL_HEADERS),
    )
    for _, target, df, headers in plan:
        write_replacing(df, target, headers)
    counts = [
        read_published(spark, target, headers)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(report).alias("report"), "row_count")
        for report, target, _, headers in plan
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stuck_invoice_totals(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Aged stuck invoices counted once each, per carrier, currency, category and owner.

    The summary counts ledger rows, so an invoice with several checks or errors counts, and adds
    its amount, several times. Here each invoice counts once per group it appears in and adds
    its amount once. Two aggregations, both combined map-side: first one row per invoice and
    group, then the group totals.
    """
    keys = ("carrier", "currency", "issue_category", "issue_owner")
    per_invoice = (
        aged_issues(ledger, config)
        .groupBy(*keys, "invoice_id")
        .agg(F.max("amount").alias("amount"))
    )
    return per_invoice.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount").cast("decimal(19,4)").alias("invoice_amount"),
    )


AGE_BUCKETS = ((0, 7, "0-7"), (8, 30, "8-30"), (31, 60, "31-60"))


def age_bucket(days: str = "days_past_due") -> Column:
    """Days past due as a bucket label: 0-7, 8-30, 31-60 or over 60."""
    expr = None
    for low, high, label in AGE_BUCKETS:
        cond = F.col(days).between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(F.col(days) > AGE_BUCKETS[-1][1], F.lit(f"over {AGE_BUCKETS[-1][1]}"))


def stuck_invoice_aging(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """How long each owner has left stuck invoices open: distinct invoices per age bucket.

    Per owner, issue category and days-past-due bucket of the aged ledger, the number of
    distinct invoices and their amount (each invoice once), with the oldest age in the group.
    """
    keys = ("issue_owner", "issue_category", "age_bucket")
    per_invoice = (
        aged_issues(ledger, config)
        .withColumn("age_bucket", age_bucket())
        .groupBy(*keys, "invoice_id")
        .agg(F.max("amount").alias("amount"), F.max("days_past_due").alias("days_past_due"))
    )
    return per_invoice.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount").cast("decimal(19,4)").alias("invoice_amount"),
        F.max("days_past_due").alias("max_days_past_due"),
    )


def carrier_issue_trend(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per carrier, currency, response week and issue category: the stuck invoices it holds.

    An invoice's response date in a category is the latest 824A or 824B date among its aged
    rows of that category, or its forwarding date when no response came back; the week starts
    on Monday. Read week over week, the counts show carriers whose rejects, validation errors
    or missing responses rise. Each invoice counts once per category and adds its amount once.
    Both aggregations combine map-side, so a carrier or invoice holding much of the ledger is
    reduced in every map task before the shuffle.
    """
    answered = F.max(F.greatest("post_date", "close_date"))
    keys = ("carrier", "currency", "issue_category")
    per_invoice = (
        aged_issues(ledger, config)
        .groupBy(*keys, "invoice_id")
        .agg(F.coalesce(answered, F.max("forwarded_date")).alias("responded_on"), F.max("amount").alias("amount"))
        .withColumn("response_week", F.date_trunc("week", "responded_on").cast("date"))
    )
    return per_invoice.groupBy("carrier", "currency", "response_week", "issue_category").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount").cast("decimal(19,4)").alias("invoice_amount"),
    )
