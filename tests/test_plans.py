"""Physical-plan checks: no Python in the hot path, no cartesian products, pushed filters."""

from __future__ import annotations

import pytest

from settlewatch import jobs

PLANNED_JOBS = [
    "issue_ledger",
    "summary_report",
    "customer_report",
    "effective_post_confirmations",
    "accounting_lookup",
    "source_contract_violations",
    "unmatched_overrides",
    "carrier_response_times",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_no_python_or_cartesian_nodes(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_due_date_filter_reaches_the_scan(spark, data_root):
    text = plan_text(jobs.open_past_due(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in text and "due_at" in text.split("PushedFilters")[1].split("]")[0]


def test_latest_message_is_reduced_before_the_shuffle(spark, data_root):
    df = jobs.effective_post_confirmations(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    partial = text.find("WindowGroupLimit")
    assert partial >= 0 and "Partial" in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(jobs.latest_request_id(spark, f"{data_root}/sf0.001"))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "file_name" not in schema and "feed_id" in schema


@pytest.mark.parametrize("name", ["carrier_issue_trend", "stuck_invoice_totals", "stuck_invoice_aging"])
def test_invoice_reports_add_one_shuffle_to_the_ledger(spark, data_root, name):
    path = f"{data_root}/sf0.001"
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        base = plan_text(jobs.issue_ledger(spark, path)).count("Exchange hashpartitioning")
        report = plan_text(getattr(jobs, name)(spark, path)).count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert report == base + 1


def test_bill_rows_are_reduced_before_the_accounting_join(spark, data_root):
    text = plan_text(jobs.enrich_accounting(spark, f"{data_root}/sf0.001"))
    limits = [line for line in text.split("\n") if "WindowGroupLimit [bill_id" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)
    assert len([line for line in limits if "company_code" in line]) == 2


def test_response_percentiles_are_combined_before_the_shuffle(spark, data_root):
    text = plan_text(jobs.carrier_response_times(spark, f"{data_root}/sf0.001")).replace("percentile_disc", "percentiledisc")
    final, partial = text.find("percentiledisc(post_days"), text.find("partial_percentiledisc")
    exchange = text.find("Exchange hashpartitioning(carrier")
    assert 0 <= final < exchange < partial


@pytest.mark.parametrize("name", ["issue_ledger", "summary_report", "apply_overrides"])
def test_the_ledger_correlates_its_feeds_once(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for feed in ("payment_requests", "post_confirmations", "close_confirmations"):
        assert text.count(f"{feed}.parquet]") == 1, feed
