"""The issue ledger: every in-scope invoice with where it is stuck and who must act.

Its grain is one row per combination of latest request, surviving 824A row, latest 824B row
per check and error on that 824B file, so an invoice can have several rows. Built as a chain
of transformations keyed on ``invoice_id``:

correlate feeds -> project 31 columns -> reassign accepted-unpaid to the provider ->
apply reviewers' latest override -> drop rows in grace -> fill accounting fields -> validate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.rules import issue_category, issue_owner, payment_state, post_action
from ..functions.scalars import (
    age_in_days,
    file_info,
    received_flag,
    short_invoice_id,
    truncate_to_date,
)
from ..operators.joins import accounting_lookup, correlate_feeds
from ..operators.updates import (
    accounting_fields,
    applicable_overrides,
    drop_in_grace,
    enrich_accounting,
    latest_override,
    override_ledger,
    reassign_owner,
)
from ..operators.validation import conform_ledger
from ..sources.scan import Sources
from .scope import (
    effective_close_confirmations,
    effective_post_confirmations,
    forwarded_past_due,
    open_past_due,
)

PLACEHOLDER_FIELDS = (
    "business_unit",
    "company_code",
    "account_number",
    "vendor_number",
    "booking_key",
    "review_remarks",
    "reviewed_by",
)


def with_defaults(df: DataFrame) -> DataFrame:
    """Add the ledger's placeholder columns: seven empty strings and a null review time."""
    return df.withColumns(
        {
            **{c: F.lit("") for c in PLACEHOLDER_FIELDS},
            "reviewed_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def correlated_feeds(sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each scope row paired with every surviving 824A and latest 824B row of its invoice.

    The feeds are cut by the open, past-due invoices (a filtered invoice scan) rather than by
    the scope itself: that set contains the scope, every invoice's messages are kept or dropped
    whole, and the final left joins from the scope drop the rest. The scope is then computed
    once, and each feed branch needs no second pass over the payment requests. Invoice ids are
    unique, so the candidates already hold one amount per invoice.
    """
    scope = forwarded_past_due(sources, as_of, config)
    candidates = open_past_due(sources.invoices, as_of, config).select("invoice_id", "amount")
    posts = effective_post_confirmations(sources, candidates, config)
    closes = effective_close_confirmations(sources, candidates)
    return correlate_feeds(scope, posts, closes)


def project_ledger(
    correlated: DataFrame, as_of: _dt.date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The 31 initial ledger columns of each correlated request, 824A and 824B row."""
    post_file, rtype, post_error = F.col("post_file"), F.col("result_type"), F.col("post_error")
    close_file, close_error = F.col("close_file"), F.col("close_error")
    close_isa = "close_isa" if config.close_info_own_isa else "post_isa"
    projected = correlated.select(
        F.col("carrier"),
        issue_category(post_file, rtype, close_file, close_error, config).alias("issue_category"),
        issue_owner(close_file, close_error, config).alias("issue_owner"),
        close_error.alias("issue_details"),
        age_in_days("due_at", as_of).alias("days_past_due"),
        age_in_days("forwarded_at", as_of).alias("days_since_forwarded"),
        F.col("invoice_id"),
        F.col("invoice_key"),
        F.col("amount"),
        F.col("currency"),
        short_invoice_id("invoice_id", config).alias("forwarded_invoice_id"),
        payment_state(post_file, rtype, close_file, close_error, config).alias("payment_state"),
        truncate_to_date("due_at").alias("due_date"),
        truncate_to_date("forwarded_at").alias("forwarded_date"),
        file_info("forwarded_file", "forwarded_isa").alias("forwarded_info"),
        received_flag(post_file).alias("post_received"),
        truncate_to_date("post_at").alias("post_date"),
        post_action(rtype, post_error, close_file, config).alias("post_action"),
        file_info("post_file", "post_isa").alias("post_info"),
        received_flag(close_file).alias("close_received"),
        F.col("check_number"),
        truncate_to_date("close_at").alias("close_date"),
        file_info("close_file", close_isa).alias("close_info"),
    )
    return with_defaults(projected)


def initial_ledger(sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The ledger before reviewers' overrides: projected, accepted-unpaid handed to the provider."""
    return reassign_owner(project_ledger(correlated_feeds(sources, as_of, config), as_of, config), config)


def effective_overrides(sources: Sources, base: DataFrame) -> DataFrame:
    """Each invoice's latest override among those matching a current ledger row."""
    return latest_override(applicable_overrides(sources.review_overrides, base))


def overridden_ledger(
    sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG, marker: str | None = None
) -> DataFrame:
    """The ledger after overrides, before the grace-period delete."""
    return override_ledger(initial_ledger(sources, as_of, config), sources.review_overrides, config, marker)


def accounting_for(
    sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """One accounting row per open, past-due invoice that has a complete chain."""
    chains = accounting_lookup(
        sources.invoice_ext,
        sources.invoice_master,
        sources.payer_details,
        sources.freight_bills,
        sources.cost_allocations,
        invoice_ids=open_past_due(sources.invoices, as_of, config).select("invoice_id"),
        config=config,
        first_per_bill=True,
    )
    return accounting_fields(chains, config)


def issue_ledger(
    sources: Sources,
    as_of: _dt.date,
    config: Config = DEFAULT_CONFIG,
    validate: bool = True,
) -> DataFrame:
    """The final 31-column ledger.

    Overrides beat the provider reassignment; overrides are ranked before grace rows are
    deleted, so a deleted row can still use up its invoice's one override. With ``validate``
    any row over a declared limit fails the job before a single row is returned.
    """
    kept = drop_in_grace(overridden_ledger(sources, as_of, config), config)
    enriched = enrich_accounting(kept, accounting_for(sources, as_of, config))
    return conform_ledger(enriched) if validate else enriched
