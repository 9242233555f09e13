"""Earlier report days against the ledger run on just what was known then."""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from settlewatch import jobs
from settlewatch.functions.scalars import midnight_literal
from settlewatch.operators.updates import drop_in_grace
from settlewatch.plans import history
from settlewatch.plans.ledger import initial_ledger
from settlewatch.schemas import STORED_SCHEMAS
from settlewatch.sources.scan import read_sources, scan_source

from conftest import AS_OF, invoice, make_sources, money, post, request, ts

FEEDS = ("payment_requests", "post_confirmations", "close_confirmations")
LAST = dt.date(2026, 7, 1)


def ledger_then(spark, folder: str, day: dt.date) -> list:
    """Stuck ledger rows of ``day``, from tables cut to what was known and the statuses of that morning."""
    sources, midnight = read_sources(spark, folder), midnight_literal(day)
    known = {name: getattr(sources, name).where(F.col("file_created_at") < midnight) for name in FEEDS}
    changes = scan_source(spark, folder, "invoice_status_changes").where(F.col("changed_at") < midnight).collect()
    status = {}
    for row in sorted(changes, key=lambda r: (r.changed_at, r.change_id)):
        status[row.invoice_id] = row.status
    statuses = spark.createDataFrame(list(status.items()), "invoice_id string, status string")
    invoices = sources.invoices.drop("status").join(statuses, "invoice_id")
    ledger = drop_in_grace(initial_ledger(dataclasses.replace(sources, invoices=invoices, **known), day))
    return ledger.where("days_since_forwarded > 5").collect()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_each_week_equals_a_run_on_what_was_known(spark, folder):
    weeks = defaultdict(dict)
    for row in jobs.backlog_history(spark, folder, LAST).collect():
        weeks[row.report_day][row.currency, row.issue_category] = (row.invoice_count, row.invoice_amount)
    assert len(weeks) > 10
    for back in (0, 9):
        day = LAST - dt.timedelta(weeks=back)
        amounts = defaultdict(dict)
        for row in ledger_then(spark, folder, day):
            amounts[row.currency, row.issue_category][row.invoice_id] = row.amount
        expected = {}
        for group, invoices in amounts.items():
            given = [a for a in invoices.values() if a is not None]
            expected[group] = (len(invoices), sum(given) if given else None)
        assert expected and weeks[day] == expected


def test_changes_lead_from_one_report_to_the_next(spark, folder):
    sides = []
    for day in (LAST - dt.timedelta(weeks=1), LAST):
        found = defaultdict(set)
        for row in ledger_then(spark, folder, day):
            found[row.invoice_id].add(row.issue_category)
        sides.append(found)
    before, after = sides
    rows = {r.invoice_id: r for r in jobs.report_changes(spark, folder, LAST).collect()}
    assert set(rows) == {i for i in before.keys() | after.keys() if before.get(i) != after.get(i)}
    for i, row in rows.items():
        assert (set(row.categories_before), set(row.categories_after)) == (before.get(i, set()), after.get(i, set()))
        kinds = {"new"} if i not in before else {"moved"} if i in after else {"no longer open", "sent again"}
        assert row.change in kinds


def test_resolved_invoices_were_stuck_that_morning(spark, folder):
    last = {}
    changes = scan_source(spark, folder, "invoice_status_changes").where("changed_at < '2026-07-01'").collect()
    for row in sorted(changes, key=lambda r: (r.changed_at, r.change_id)):
        closed = (row.status or "").rstrip(" ").lower() == "closed"
        last[row.invoice_id] = (last.get(row.invoice_id) or row.changed_at.date()) if closed else None
    found = defaultdict(set)
    for r in jobs.resolved_stuck_invoices(spark, folder, LAST).collect():
        assert last[r.invoice_id] == r.closed_on
        found[r.closed_on].add((r.invoice_id, r.issue_category, r.days_past_due, r.days_since_forwarded))
    busiest = max(found, key=lambda day: len(found[day]))
    expected = {
        (r.invoice_id, r.issue_category, r.days_past_due, r.days_since_forwarded)
        for r in ledger_then(spark, folder, busiest)
        if last.get(r.invoice_id) == busiest
    }
    assert found[busiest] == expected


def test_reopened_late_and_resent_invoices(spark):
    # Made-up histories. All invoices were due on 10 March and sent on 1 March.
    histories = {
        "closed": [("Open", "03-01"), ("Closed", "03-15"), ("closed ", "03-18")],
        "twice": [("Open", "03-01"), ("Closed", "03-12"), ("Open", "03-13"), ("Closed", "03-17")],
        "reopened": [("Open", "03-01"), ("Closed", "03-12"), ("Open", "03-13")],
        "broken": [("Open", "03-01"), ("Closed", "03-12"), (None, "03-13"), ("Closed", "03-17")],
        "early": [("Open", "03-01"), ("Closed", "03-09")],
        "later": [("Open", "03-01"), ("Closed", "03-20")],
        "resent": [("Open", "03-01")],
        "moved": [("Open", "03-01")],
    }
    changes = [
        (n, name, status, ts(f"2024-{day} 12:00:00"))
        for name, steps in histories.items()
        for n, (status, day) in enumerate(steps)
    ]
    sources = make_sources(
        spark,
        invoices=[invoice(invoice_id=i) for i in histories],
        payment_requests=[request(invoice_id=i) for i in histories]
        + [request(invoice_id="resent", feed_id=2, file_created_at=ts("2024-03-18 00:00:00"))],
        post_confirmations=[
            post(invoice_id="moved", result_type="Reject"),
            post(invoice_id="moved", feed_id=0, file_created_at=ts("2024-03-16 08:00:00")),
        ],
    )
    frame = spark.createDataFrame(changes, STORED_SCHEMAS["invoice_status_changes"])
    resolved = history.resolved_stuck_invoices(sources, frame, AS_OF).collect()
    assert {(r.invoice_id, r.closed_on.day, r.days_past_due, r.days_since_forwarded) for r in resolved} == {
        ("closed", 15, 5, 14),
        ("twice", 17, 7, 16),
    }
    news = history.report_changes(sources, frame, AS_OF, AS_OF - dt.timedelta(days=6)).collect()
    rejected, accepted = ["824A Received - Reject"], ["824A Accept 824B Not Received"]
    assert {r.invoice_id: r.change for r in news} == {
        "closed": "no longer open", "twice": "no longer open", "resent": "sent again", "moved": "moved",
    }
    assert [(r.categories_before, r.categories_after) for r in news if r.change == "moved"] == [(rejected, accepted)]
    weeks = history.backlog_history(sources, frame, AS_OF, weeks=1).collect()
    assert {(r.issue_category, r.invoice_count, r.invoice_amount) for r in weeks} == {
        (accepted[0], 1, money(100)), ("No 824A OR 824B Received", 2, money(200)),
    }


def test_more_days_take_no_more_shuffles(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sources, changes = read_sources(spark, folder), scan_source(spark, folder, "invoice_status_changes")
    plans = [
        history.backlog_history(sources, changes, LAST, weeks=n)._jdf.queryExecution().executedPlan().toString()
        for n in (1, 52)
    ]
    assert plans[0].count("Exchange ") == plans[1].count("Exchange ") > 0


def test_many_invoices_are_dealt_over_more_tasks(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    sources, changes = read_sources(spark, folder), scan_source(spark, folder, "invoice_status_changes")
    expected = history.backlog_history(sources, changes, LAST).collect()
    count = sources.invoices.count()
    monkeypatch.setattr(history, "INVOICES_PER_TASK", count // 20)
    tasks = count // (count // 20) + 1
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        frame = history.backlog_history(sources, changes, LAST)
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, frame.collect())) == sorted(map(str, expected))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # The days, three kinds of messages, and the last of these again after their errors are attached.
    assert len(re.findall(rf"Exchange hashpartitioning\(\w+#\d+, {tasks}\)", plan)) == 5
