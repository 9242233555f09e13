"""Reports fail on a bad ledger row that their own filter would drop; reviews are counted by outcome."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from conftest import AS_OF, INV, invoice, make_sources, override, post, request, ts
from settlewatch.operators.joins import restrict_to_scope
from settlewatch.plans.audits import reviewer_activity, unrouted_issues
from settlewatch.plans.ledger import issue_ledger
from settlewatch.plans.reports import (
    aged_issues,
    carrier_issue_trend,
    issues_for_owner,
    stuck_invoice_aging,
    stuck_invoice_totals,
    summary_report,
)

REPORTS = {
    "summary_report": summary_report,
    "aged_issues": aged_issues,
    "issues_for_owner": lambda ledger: issues_for_owner(ledger, "Provider"),
    "unrouted_issues": unrouted_issues,
    "stuck_invoice_totals": stuck_invoice_totals,
    "stuck_invoice_aging": stuck_invoice_aging,
    "carrier_issue_trend": carrier_issue_trend,
}


@pytest.mark.parametrize("name", REPORTS)
def test_filters_do_not_hide_a_bad_row(spark, name):
    # A null carrier on an invoice forwarded three days ago: too young for every report, and the customer's.
    sources = make_sources(
        spark,
        invoices=[invoice(carrier=None)],
        payment_requests=[request(file_created_at=ts("2024-03-17 08:00:00"))],
    )
    ledger = issue_ledger(sources, AS_OF)
    with pytest.raises(PySparkException, match="ledger carrier null"):
        REPORTS[name](ledger).collect()


def test_request_resent_after_the_response_keeps_the_response_week(spark):
    sources = make_sources(
        spark,
        invoices=[invoice()],
        payment_requests=[request(file_created_at=ts("2024-03-12 08:00:00"))],
        post_confirmations=[post(result_type="Reject", error_message="no", file_created_at=ts("2024-03-05 08:00:00"))],
    )
    rows = carrier_issue_trend(issue_ledger(sources, AS_OF)).collect()
    assert [r.response_week for r in rows] == [dt.date(2024, 3, 4)]


def test_reviewer_activity_counts_each_override_once(spark):
    waiting = "No 824A OR 824B Received"
    reviews = [
        override(issue_category=waiting, reviewed_by="ann", reviewed_at=ts("2024-03-15 10:00:00")),
        override(issue_category=waiting, reviewed_by="ann", reviewed_at=ts("2024-03-15 10:00:00")),
        override(issue_category=waiting, reviewed_by="ann", reviewed_at=ts("2024-03-02 10:00:00")),
        override(issue_category="824B Not Loaded", reviewed_by="ben", reviewed_at=ts("2024-02-02 10:00:00")),
        override(invoice_id="other", issue_category=waiting, reviewed_by=None, reviewed_at=None),
    ]
    sources = make_sources(
        spark, invoices=[invoice()], payment_requests=[request()], review_overrides=reviews
    )
    rows = {tuple(r) for r in reviewer_activity(sources, AS_OF).collect()}
    assert rows == {
        ("ann", dt.date(2024, 3, 1), 1, 0, 1),
        ("ben", dt.date(2024, 2, 1), 0, 1, 0),
        (None, None, 0, 1, 0),
    }


def test_scope_cut_spreads_a_dominant_invoice(spark):
    feed = spark.createDataFrame([(i, INV if i % 10 else "other") for i in range(2000)], "feed_id long, invoice_id string")
    scope = spark.createDataFrame([(INV,), (INV,)], "invoice_id string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = [n for n in restrict_to_scope(feed, scope, spread=16).rdd.glom().map(len).collect() if n]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(parts) == 1800
    assert len(parts) > 2
