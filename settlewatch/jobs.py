"""Runnable jobs: one function per report, check or building block, each ``(spark, source_dir)``.

``source_dir`` is a folder holding one ``<table>.parquet`` per source table, or a catalog schema. Every job reads
the whole tables, canonicalizes coded values on read and returns a DataFrame; nothing is
collected. Jobs that age invoices take ``as_of`` (default: the packaged report date; None: today) and read it
once, so all rows and reports of a run share one date.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import functions as fx
from .config import DEFAULT_CONFIG, DEFAULT_REPORT_DATE, Config
from .operators import joins as _joins
from .operators import latest as _latest
from .operators import reporting as _reporting
from .operators import updates as _updates
from .operators import validation as _validation
from .plans import audits as _audits
from .plans import follow_up as _follow_up
from .plans import history as _history
from .plans import ledger as _ledger
from .plans import money as _money
from .plans import reports as _reports
from .plans import response_times as _response_times
from .plans import scope as _scope
from .schemas import SOURCE_NAMES, SUMMARY_HEADERS
from .session import as_of_date as _as_of_date
from .session import checkpoint_dir as _checkpoint_dir
from .sources import load_source_catalog as _load_source_catalog
from .sources import publish_report as _publish_report
from .sources import read_sources, scan_source as _scan_source
from .streaming import issue_ledger as _stream_ledger
from .streaming import latest as _stream_latest

LEDGER_KEY_VIEW = (
    "invoice_id",
    "issue_category",
    "issue_owner",
    "days_past_due",
    "days_since_forwarded",
    "check_number",
    "issue_details",
)


def _sources(spark: SparkSession, source_dir: str, config: Config = DEFAULT_CONFIG):
    return read_sources(spark, source_dir, config)


def _ledger_of(spark, source_dir, as_of, config=DEFAULT_CONFIG) -> DataFrame:
    return _ledger.issue_ledger(_sources(spark, source_dir, config), _as_of_date(spark, as_of), config)


def _checkpointed_ledger(spark, source_dir, as_of, config=DEFAULT_CONFIG) -> DataFrame:
    """The validated ledger, computed once and cut from its lineage in the checkpoint folder.

    Detail reports read the ledger twice (rows, and whether there are any); reading a
    checkpoint keeps that to one computation, and a lost executor recomputes from it.
    """
    _checkpoint_dir(spark)
    return _ledger_of(spark, source_dir, as_of, config).checkpoint(eager=True)


# --- sources, scalar helpers -------------------------------------------------------------


def scan_source(spark: SparkSession, source_dir: str, name: str = "post_confirmations") -> DataFrame:
    """Every stored row of one source table, with declared names and types."""
    return _scan_source(spark, source_dir, name)


def load_source_catalog(spark: SparkSession, source_dir: str, schema: str = "payments") -> DataFrame:
    """Load the source files into tables of a catalog schema, which can then stand for ``source_dir``."""
    return _load_source_catalog(spark, source_dir, schema)


def canonical_values(spark: SparkSession, source_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct stored coded value and the canonical spelling jobs read it as."""
    raw = {name: _scan_source(spark, source_dir, name) for name in SOURCE_NAMES}
    return _audits.canonical_values(raw, config)


def as_of_date(
    spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Every invoice with the run's as-of date (the caller's, or today's read once)."""
    day = _as_of_date(spark, as_of)
    return _scan_source(spark, source_dir, "invoices").select(
        "invoice_id", fx.date_literal(day).alias("as_of")
    )


def age_in_days(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Calendar days past due of every invoice."""
    inv = _scan_source(spark, source_dir, "invoices")
    return inv.select("invoice_id", fx.age_in_days("due_at", _as_of_date(spark, as_of)).alias("days_past_due"))


def truncate_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar date of every payment request's file time."""
    req = _scan_source(spark, source_dir, "payment_requests")
    return req.select("feed_id", fx.truncate_to_date("file_created_at").alias("forwarded_date"))


def format_report_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice due dates as MM-dd-yyyy text."""
    inv = _scan_source(spark, source_dir, "invoices")
    return inv.select("invoice_id", fx.format_report_date(F.to_date("due_at")).alias("due_text"))


def short_invoice_id(spark: SparkSession, source_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every invoice id as forwarded for payment."""
    inv = _scan_source(spark, source_dir, "invoices")
    return inv.select(
        "invoice_id", fx.short_invoice_id("invoice_id", config).alias("forwarded_invoice_id")
    )


def file_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """File description of every payment request."""
    req = _scan_source(spark, source_dir, "payment_requests")
    return req.select("feed_id", fx.file_info("file_name", "isa").alias("forwarded_info"))


def booking_key(spark: SparkSession, source_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Booking key of every payer bill."""
    payer = _scan_source(spark, source_dir, "payer_details")
    return payer.select("bill_id", fx.booking_key("booking_tag", config).alias("booking_key"))


def blank_if_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight bill account numbers with null read as ''."""
    bills = _scan_source(spark, source_dir, "freight_bills")
    return bills.select("bill_id", fx.blank_if_null("account_number").alias("account_number"))


def received_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each 824A counts as received (its file name is present)."""
    posts = _scan_source(spark, source_dir, "post_confirmations")
    return posts.select("feed_id", "file_name", fx.received_flag("file_name").alias("post_received"))


def matches_prefix(spark: SparkSession, source_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Whether each payment error is one the provider must resolve."""
    errors = _scan_source(spark, source_dir, "payment_errors")
    return errors.select(
        "error_message",
        fx.matches_prefix("error_message", config.provider_error_prefixes).alias("is_provider_error"),
    )


# --- latest messages ---------------------------------------------------------------------


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole payment-request rows carrying their invoice's highest feed id."""
    req = _scan_source(spark, source_dir, "payment_requests")
    return _latest.latest_per_key(req, ["invoice_id"])


def latest_request_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest payment-request id per invoice."""
    src = _sources(spark, source_dir)
    return _latest.max_id_per_group(src.payment_requests, ["invoice_id"])


def latest_post_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest 824A id per invoice and canonical result type."""
    src = _sources(spark, source_dir)
    return _latest.max_id_per_group(src.post_confirmations, ["invoice_id", "result_type"])


def latest_close_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest 824B id per invoice and check number."""
    src = _sources(spark, source_dir)
    return _latest.max_id_per_group(src.close_confirmations, ["invoice_id", "check_number"])


def conflicting_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices whose latest 824A messages carry more than one result type."""
    return _latest.conflicting_results(latest_post_id(spark, source_dir))


def suppress_rejects(spark: SparkSession, source_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Latest 824A ids per type with rejects overruled by any other type."""
    kept = _latest.suppress_rejects(latest_post_id(spark, source_dir), config=config)
    return kept.select("invoice_id", "result_type", "feed_id")


def distinct_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct payment-request contents, ignoring the surrogate id."""
    req = _scan_source(spark, source_dir, "payment_requests")
    return req.select(*_scope.REQUEST_COLUMNS).distinct()


# --- scope and feeds ---------------------------------------------------------------------


def open_past_due(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Open invoices due before the as-of date, stored columns unchanged."""
    return _scope.open_past_due(_scan_source(spark, source_dir, "invoices"), _as_of_date(spark, as_of))


def join_invoices(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Latest payment requests joined to open, past-due invoices (no deduplication)."""
    src = _sources(spark, source_dir)
    latest = _latest.latest_per_key(src.payment_requests, ["invoice_id"])
    return _scope.join_invoices(latest, _scope.open_past_due(src.invoices, _as_of_date(spark, as_of)))


def forwarded_past_due(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """The run's scope: open, past-due invoices with their latest request."""
    return _scope.forwarded_past_due(_sources(spark, source_dir), _as_of_date(spark, as_of))


def restrict_to_scope(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """824A rows of in-scope invoices, stored columns unchanged."""
    src = _sources(spark, source_dir)
    raw_posts = _scan_source(spark, source_dir, "post_confirmations")
    return _joins.restrict_to_scope(raw_posts, _scope.forwarded_past_due(src, _as_of_date(spark, as_of)), spread=16)


def effective_post_confirmations(
    spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Surviving 824A rows of the scope."""
    src = _sources(spark, source_dir)
    return _scope.effective_post_confirmations(src, _scope.forwarded_past_due(src, _as_of_date(spark, as_of)))


def effective_close_confirmations(
    spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Latest 824B rows per in-scope invoice and check, with their errors."""
    src = _sources(spark, source_dir)
    scope = _scope.forwarded_past_due(src, _as_of_date(spark, as_of))
    return _scope.effective_close_confirmations(src, scope.select("invoice_id", "amount").distinct())


def attach_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every 824B row with each error recorded for its invoice and file."""
    closes = _scan_source(spark, source_dir, "close_confirmations")
    errors = _scan_source(spark, source_dir, "payment_errors")
    return _joins.attach_errors(closes, errors).select(
        "feed_id", "invoice_id", "file_name", "check_number", "error_message"
    )


def correlate_feeds(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Each scope row with every surviving 824A and latest 824B row of its invoice."""
    corr = _ledger.correlated_feeds(_sources(spark, source_dir), _as_of_date(spark, as_of))
    return corr.select(
        "invoice_id",
        "forwarded_file",
        "post_file",
        "result_type",
        "post_error",
        "close_file",
        "check_number",
        "close_error",
    )


def with_defaults(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Scope rows with the ledger's placeholder columns."""
    scope = _scope.forwarded_past_due(_sources(spark, source_dir), _as_of_date(spark, as_of))
    return _ledger.with_defaults(scope.select("invoice_id")).select(
        "invoice_id", *_ledger.PLACEHOLDER_FIELDS, "reviewed_at"
    )


# --- classification rules ----------------------------------------------------------------


def _rule_view(spark, source_dir, as_of, cols, rule_name, rule) -> DataFrame:
    corr = _ledger.correlated_feeds(_sources(spark, source_dir), _as_of_date(spark, as_of))
    return corr.select(*cols, rule.alias(rule_name))


def issue_category(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Where each correlated row is stuck."""
    c = F.col
    rule = fx.issue_category(c("post_file"), c("result_type"), c("close_file"), c("close_error"))
    cols = ("invoice_id", "post_file", "result_type", "close_file", "close_error")
    return _rule_view(spark, source_dir, as_of, cols, "issue_category", rule)


def payment_state(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Lifecycle state of each correlated row."""
    c = F.col
    rule = fx.payment_state(c("post_file"), c("result_type"), c("close_file"), c("close_error"))
    cols = ("invoice_id", "post_file", "result_type", "close_file", "close_error")
    return _rule_view(spark, source_dir, as_of, cols, "payment_state", rule)


def issue_owner(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Who must act on each correlated row, before reassignment and overrides."""
    rule = fx.issue_owner(F.col("close_file"), F.col("close_error"))
    cols = ("invoice_id", "close_file", "close_error")
    return _rule_view(spark, source_dir, as_of, cols, "issue_owner", rule)


def post_action(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Effective 824A result of each correlated row."""
    rule = fx.post_action(F.col("result_type"), F.col("post_error"), F.col("close_file"))
    cols = ("invoice_id", "result_type", "post_error", "close_file")
    return _rule_view(spark, source_dir, as_of, cols, "post_action", rule)


# --- ledger ------------------------------------------------------------------------------


def project_ledger(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """The 31 initial ledger columns of every correlated row."""
    day = _as_of_date(spark, as_of)
    return _ledger.project_ledger(_ledger.correlated_feeds(_sources(spark, source_dir), day), day)


def conform_ledger(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Projected ledger rows in declared types; fails the job on any violation."""
    return _validation.conform_ledger(project_ledger(spark, source_dir, as_of))


def reassign_owner(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Projected ledger with accepted-unpaid rows handed to the provider."""
    out = _updates.reassign_owner(project_ledger(spark, source_dir, as_of))
    return out.select("invoice_id", "issue_category", "issue_owner", "check_number", "issue_details")


def applicable_overrides(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Overrides matching a current ledger row on invoice and category."""
    src = _sources(spark, source_dir)
    base = _ledger.initial_ledger(src, _as_of_date(spark, as_of))
    return _updates.applicable_overrides(src.review_overrides, base)


def latest_override(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Each invoice's one applicable override."""
    src = _sources(spark, source_dir)
    return _ledger.effective_overrides(src, _ledger.initial_ledger(src, _as_of_date(spark, as_of)))


def apply_overrides(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Ledger rows after reviewers' overrides (before the grace delete)."""
    out = _ledger.overridden_ledger(_sources(spark, source_dir), _as_of_date(spark, as_of))
    return out.select(
        "invoice_id",
        "issue_category",
        "issue_owner",
        "review_remarks",
        "reviewed_by",
        "reviewed_at",
        "check_number",
        "issue_details",
    )


def drop_in_grace(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Overridden ledger rows outside the grace period."""
    out = _updates.drop_in_grace(_ledger.overridden_ledger(_sources(spark, source_dir), _as_of_date(spark, as_of)))
    return out.select(*LEDGER_KEY_VIEW)


def accounting_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every complete accounting chain of every invoice."""
    src = _sources(spark, source_dir)
    return _joins.accounting_lookup(
        src.invoice_ext, src.invoice_master, src.payer_details, src.freight_bills, src.cost_allocations
    )


def enrich_accounting(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """The five accounting fields of every ledger invoice."""
    ledger = _ledger_of(spark, source_dir, as_of)
    return ledger.select("invoice_id", *_updates.ACCOUNTING_FIELDS).distinct()


def issue_ledger(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """The validated 31-column issue ledger."""
    return _ledger_of(spark, source_dir, as_of)


def issue_ledger_own_isa(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """The issue ledger with the 824B file text naming the 824B's own interchange number."""
    config = dataclasses.replace(DEFAULT_CONFIG, close_info_own_isa=True)
    return _ledger_of(spark, source_dir, as_of, config)


def ledger_violations(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Values that would fail the ledger's validation."""
    return _audits.all_ledger_violations(_sources(spark, source_dir), _as_of_date(spark, as_of))


def source_contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaches of the sources' key contract."""
    return _audits.source_contract_violations(_sources(spark, source_dir))


# --- reports -----------------------------------------------------------------------------


def aged_issues(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Ledger rows forwarded more than the report age ago."""
    return _reports.aged_issues(_ledger_of(spark, source_dir, as_of)).select(*LEDGER_KEY_VIEW)


def issues_for_owner(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date | None = DEFAULT_REPORT_DATE,
    owner: str = DEFAULT_CONFIG.customer,
) -> DataFrame:
    """Ledger rows routed to one owner."""
    rows = _reports.issues_for_owner(_ledger_of(spark, source_dir, as_of), owner)
    return rows.select(*LEDGER_KEY_VIEW)


def summarize_issues(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Ledger row count and amount per carrier, currency, category and owner (no age filter)."""
    return _reporting.summarize_issues(_ledger_of(spark, source_dir, as_of))


def summary_report(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """The summary report, largest groups first."""
    return _reports.summary_report(_ledger_of(spark, source_dir, as_of))


def stuck_invoice_summary(
    spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE
) -> DataFrame:
    """The summary before reviewers' overrides and accounting fields."""
    base = _ledger.initial_ledger(_sources(spark, source_dir), _as_of_date(spark, as_of))
    aged = _updates.drop_in_grace(base).where(F.col("days_since_forwarded") > DEFAULT_CONFIG.report_age_days)
    return _reporting.summarize_issues(aged).orderBy(*_reporting.summary_order())


def customer_report(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Detail report of the customer's stuck invoices."""
    return _reports.customer_report(_checkpointed_ledger(spark, source_dir, as_of))


def provider_report(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Detail report of the provider's stuck invoices."""
    return _reports.provider_report(_checkpointed_ledger(spark, source_dir, as_of))


def with_empty_placeholder(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date | None = DEFAULT_REPORT_DATE,
    owner: str = DEFAULT_CONFIG.customer,
) -> DataFrame:
    """Detail report of one owner, with a 'No Records' row when nothing qualifies."""
    return _reports.detail_report(_checkpointed_ledger(spark, source_dir, as_of), owner)


def unrouted_issues(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Aged rows of owners other than provider and customer."""
    return _audits.unrouted_issues(_ledger_of(spark, source_dir, _as_of_date(spark, as_of)))


def project_detail(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Every ledger row in detail-report columns, without filters."""
    return _reporting.project_detail(_ledger_of(spark, source_dir, as_of))


def order_summary(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Issue summary rows with their 1-based position, largest groups first."""
    summary = _reporting.summarize_issues(_ledger_of(spark, source_dir, as_of))
    ranked = _reporting.with_position(summary, _reporting.summary_order())
    return ranked.select(
        "position", "carrier", "currency", "issue_category", "issue_owner", "invoice_count", "invoice_amount"
    )


def order_detail(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Customer detail rows with their 1-based position in report order."""
    detail = _reports.customer_report(_checkpointed_ledger(spark, source_dir, as_of))
    ranked = _reporting.with_position(detail, _reporting.detail_order())
    return ranked.select(
        "position", "carrier", "days_past_due", "invoice_id", "check_number", "issue_details", "post_action"
    )


def publish_report(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date | None = DEFAULT_REPORT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Replace ``target`` (default: the summary report folder) with the summary, read back."""
    summary = _reports.summary_report(_ledger_of(spark, source_dir, as_of))
    target = target or _reports.default_targets(spark).summary
    return _publish_report(summary, target, SUMMARY_HEADERS)


def publish_closed_loop_reports(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date | None = DEFAULT_REPORT_DATE,
    targets: _reports.ReportTargets | None = None,
) -> DataFrame:
    """Build the ledger once and replace the summary and both detail report tables."""
    day = _as_of_date(spark, as_of)
    return _reports.publish_closed_loop_reports(spark, _sources(spark, source_dir), day, targets)


# --- audits ------------------------------------------------------------------------------


def applied_overrides(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Overrides that changed ledger rows, with owner before and after."""
    return _audits.applied_overrides(_sources(spark, source_dir), _as_of_date(spark, as_of))


def unmatched_overrides(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Overrides of ledger invoices that do not apply, and why."""
    return _audits.unmatched_overrides(_sources(spark, source_dir), _as_of_date(spark, as_of))


def reviewer_activity(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """How many overrides of each reviewer and month were applied, matched nothing or were superseded."""
    return _audits.reviewer_activity(_sources(spark, source_dir), _as_of_date(spark, as_of))


# --- follow-up lists ---------------------------------------------------------------------


def past_due_coverage(
    spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Every open, past-due invoice: reported as stuck, or why not."""
    return _follow_up.past_due_coverage(_sources(spark, source_dir), _as_of_date(spark, as_of))


def accounting_gaps(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Forwarded, past-due invoices without accounting fields, and the missing link."""
    return _follow_up.accounting_gaps(_sources(spark, source_dir), _as_of_date(spark, as_of))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid against invoiced amount of every invoice with payments."""
    return _follow_up.payment_reconciliation(_sources(spark, source_dir))


def unmatched_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and errors whose invoice, request or file is missing."""
    return _follow_up.unmatched_messages(_sources(spark, source_dir))


# --- money -------------------------------------------------------------------------------


def month_end_accruals(
    spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE
) -> DataFrame:
    """What is still owed on open invoices per company code, business unit and currency."""
    return _money.month_end_accruals(_sources(spark, source_dir), _as_of_date(spark, as_of))


def double_billed_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices that a carrier seems to have billed twice, and how many of them were paid."""
    return _money.double_billed_invoices(_sources(spark, source_dir))


def reject_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of rejected payment requests, per reject reason."""
    return _money.reject_outcomes(_sources(spark, source_dir))


# --- history -----------------------------------------------------------------------------


def backlog_history(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Stuck invoices and amounts week by week over half a year, each week as known then."""
    changes = _scan_source(spark, source_dir, "invoice_status_changes")
    return _history.backlog_history(_sources(spark, source_dir), changes, _as_of_date(spark, as_of))


def resolved_stuck_invoices(
    spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Invoices closed after being stuck: when, where they were stuck and how late they were."""
    changes = _scan_source(spark, source_dir, "invoice_status_changes")
    return _history.resolved_stuck_invoices(_sources(spark, source_dir), changes, _as_of_date(spark, as_of))


def report_changes(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date | None = DEFAULT_REPORT_DATE,
    since: _dt.date | None = None,
) -> DataFrame:
    """What changed among stuck invoices since an earlier day (default: a week before)."""
    day = _as_of_date(spark, as_of)
    changes = _scan_source(spark, source_dir, "invoice_status_changes")
    return _history.report_changes(_sources(spark, source_dir), changes, day, since or day - _dt.timedelta(weeks=1))


# --- incremental and streaming -----------------------------------------------------------


def stream_latest_requests(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Latest payment requests kept current by a restartable stream; returns the stored state."""
    return _stream_latest.run_latest_requests(spark, source_dir, state_dir)


def upsert_latest_messages(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Latest message id per group of all three feeds, merged batch by batch into stored state."""
    return _stream_latest.run_latest_message_ids(spark, source_dir, state_dir)


def stream_issue_ledger(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date | None = DEFAULT_REPORT_DATE,
    state_dir: str | None = None,
) -> DataFrame:
    """The issue ledger maintained incrementally as messages arrive; returns the stored ledger."""
    return _stream_ledger.run_issue_ledger(spark, source_dir, _as_of_date(spark, as_of), state_dir)



def stuck_invoice_totals(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Aged stuck invoices counted once each per carrier, currency, category and owner."""
    return _reports.stuck_invoice_totals(_ledger_of(spark, source_dir, as_of))


def stuck_invoice_aging(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Distinct aged stuck invoices per owner, category and days-past-due bucket."""
    return _reports.stuck_invoice_aging(_ledger_of(spark, source_dir, as_of))


def carrier_issue_trend(spark: SparkSession, source_dir: str, as_of: _dt.date | None = DEFAULT_REPORT_DATE) -> DataFrame:
    """Stuck invoices per carrier, currency, week of their last response and issue category."""
    return _reports.carrier_issue_trend(_ledger_of(spark, source_dir, as_of))


def carrier_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and request month, days from the latest 810 to the first 824A and 824B."""
    return _response_times.carrier_response_times(_sources(spark, source_dir))
