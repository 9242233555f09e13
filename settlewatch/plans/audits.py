"""Audit views around the ledger: overrides that applied or not, unrouted rows, data checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.canonical import canonical_spellings, canonicalize
from ..operators.updates import in_grace, override_ledger
from ..operators.validation import (
    feed_group_violations,
    invoice_key_violations,
    ledger_violations,
    where_valid,
)
from ..schemas import FEED_GROUPS
from ..sources.scan import Sources
from .ledger import (
    correlated_feeds,
    effective_overrides,
    initial_ledger,
    issue_ledger,
    project_ledger,
)

OVERRIDE_COLUMNS = (
    "invoice_id",
    "issue_category",
    "owner_override",
    "review_remarks",
    "reviewed_by",
    "reviewed_at",
)


def applied_overrides(
    sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Ledger rows an override changed: owner before and after, and whether grace keeps them."""
    base = initial_ledger(sources, as_of, config).withColumn("owner_before", F.col("issue_owner"))
    changed = override_ledger(base, sources.review_overrides, config, marker="_overridden")
    return (
        changed.where(F.col("_overridden"))
        .select(
            "invoice_id",
            "owner_before",
            "issue_category",
            F.col("issue_owner").alias("owner_after"),
            "reviewed_by",
            "reviewed_at",
            (~F.coalesce(in_grace(config=config), F.lit(False))).alias("kept_in_ledger"),
        )
        .distinct()
    )


def unmatched_overrides(
    sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Overrides of ledger invoices that do not apply: stale category, or superseded.

    'stale category' when the override's category matches none of the invoice's ledger rows,
    else 'superseded' by a newer override of the invoice. Rows identical to the applied
    override are that override and are not listed.
    """
    base = initial_ledger(sources, as_of, config)
    overrides = sources.review_overrides.join(
        base.select("invoice_id"), on="invoice_id", how="left_semi"
    )
    winners = effective_overrides(sources, base)
    o, w = overrides.alias("o"), winners.alias("w")
    losers = o.join(
        w, on=[F.col(f"o.{c}").eqNullSafe(F.col(f"w.{c}")) for c in OVERRIDE_COLUMNS], how="left_anti"
    )
    categories = (
        base.select("invoice_id", "issue_category").distinct().withColumn("_matches", F.lit(True))
    )
    return losers.join(categories, on=["invoice_id", "issue_category"], how="left").select(
        *OVERRIDE_COLUMNS,
        F.when(F.col("_matches"), F.lit("superseded")).otherwise(F.lit("stale category")).alias(
            "status"
        ),
    )


def reviewer_activity(sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per reviewer and month of review: overrides applied, unmatched and superseded.

    Overrides that are equal in every column count once. One is applied if it is its invoice's latest
    matching override, unmatched if no ledger row has its invoice and category, else superseded.
    """
    base = initial_ledger(sources, as_of, config)
    overrides = sources.review_overrides.select(*OVERRIDE_COLUMNS).distinct()
    winners = effective_overrides(sources, base).select(*OVERRIDE_COLUMNS).distinct().withColumn("_won", F.lit(True))
    matches = base.select("invoice_id", "issue_category").distinct().withColumn("_matches", F.lit(True))
    o, w = overrides.alias("o"), winners.alias("w")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"w.{c}")) for c in OVERRIDE_COLUMNS]
    judged = o.join(w, on=same, how="left").select("o.*", "_won").join(matches, ["invoice_id", "issue_category"], "left")
    month = F.date_trunc("month", "reviewed_at").cast("date").alias("review_month")
    return judged.groupBy("reviewed_by", month).agg(
        F.count_if(F.col("_won").isNotNull()).alias("applied"),
        F.count_if(F.col("_won").isNull() & F.col("_matches").isNull()).alias("unmatched"),
        F.count_if(F.col("_won").isNull() & F.col("_matches").isNotNull()).alias("superseded"),
    )


def unrouted_issues(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Aged rows whose owner is neither provider nor customer: in the summary, in no detail."""
    routed = f"issue_owner IN ('{config.provider}', '{config.customer}')"
    unrouted = f"days_since_forwarded > {config.report_age_days} AND NOT coalesce({routed}, false)"
    return where_valid(ledger, unrouted).select(
        "invoice_id", "issue_category", "issue_owner", "review_remarks", "reviewed_by", "reviewed_at"
    )


def all_ledger_violations(
    sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Quarantine list: limit violations in the final ledger and in the projected ledger."""
    final = issue_ledger(sources, as_of, config, validate=False)
    projected = project_ledger(correlated_feeds(sources, as_of, config), as_of, config)
    return ledger_violations(final).unionByName(ledger_violations(projected)).distinct()


def source_contract_violations(sources: Sources) -> DataFrame:
    """Breaches of the key contract the latest-message logic relies on."""
    frames = {
        "payment_requests": sources.payment_requests,
        "post_confirmations": sources.post_confirmations,
        "close_confirmations": sources.close_confirmations,
    }
    out = invoice_key_violations(sources.invoices)
    for name, groups in FEED_GROUPS.items():
        out = out.unionByName(feed_group_violations(frames[name], name, groups))
    return out


def canonical_values(raw: dict[str, DataFrame], config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct stored coded value with its canonical spelling.

    ``raw`` holds the source tables as stored (not yet canonical), keyed by table name.
    """
    out = None
    for source, spellings in canonical_spellings(config).items():
        table, column = source.split(".")
        values = (
            raw[table]
            .select(F.col(column).alias("raw_value"))
            .where(F.col("raw_value").isNotNull())
            .distinct()
            .select(
                F.lit(source).alias("source"),
                "raw_value",
                canonicalize("raw_value", spellings).alias("canonical_value"),
            )
        )
        out = values if out is None else out.unionByName(values)
    return out
