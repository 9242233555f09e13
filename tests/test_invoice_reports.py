"""Invoice-level reports against plain Python over a small ledger built in the test."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest

from settlewatch.plans.reports import carrier_issue_trend, stuck_invoice_aging, stuck_invoice_totals
from settlewatch.schemas import LEDGER_NAMES, LEDGER_SCHEMA

D = dt.date
# Made-up ledger rows: one invoice in two categories and with two checks, an exact repeat, a row
# below the report age, unknown ages, and rows without any message date.
ROWS = [
    dict(carrier="C1", issue_category="824B Not Loaded", issue_owner="Customer", invoice_id="i1",
         amount=Decimal("10.5"), currency="EUR", days_past_due=9, days_since_forwarded=12,
         forwarded_date=D(2026, 6, 1), post_date=D(2026, 6, 10), close_date=D(2026, 6, 16),
         check_number="k1"),
    dict(carrier="C1", issue_category="824B Not Loaded", issue_owner="Customer", invoice_id="i1",
         amount=Decimal("10.5"), currency="EUR", days_past_due=9, days_since_forwarded=12,
         forwarded_date=D(2026, 6, 1), post_date=D(2026, 6, 10), close_date=D(2026, 6, 22),
         check_number="k2"),
    dict(carrier="C1", issue_category="824B Validation Error", issue_owner="Provider", invoice_id="i1",
         amount=Decimal("10.5"), currency="EUR", days_past_due=9, days_since_forwarded=12,
         forwarded_date=D(2026, 6, 1), post_date=None, close_date=D(2026, 6, 3)),
    dict(carrier="C1", issue_category="No 824A OR 824B Received", issue_owner="Customer",
         invoice_id="i2", amount=Decimal("4"), currency="EUR", days_past_due=70,
         days_since_forwarded=80, forwarded_date=D(2026, 4, 12)),
    dict(carrier="C1", issue_category="No 824A OR 824B Received", issue_owner="Customer",
         invoice_id="i2", amount=Decimal("4"), currency="EUR", days_past_due=70,
         days_since_forwarded=80, forwarded_date=D(2026, 4, 12)),
    dict(carrier="C2", issue_category=None, issue_owner=None, invoice_id="i3", amount=None,
         currency="USD", days_past_due=None, days_since_forwarded=6),
    dict(carrier="C2", issue_category="824A Received - Reject", issue_owner="Customer",
         invoice_id="i4", amount=Decimal("7.25"), currency="USD", days_past_due=3,
         days_since_forwarded=5, forwarded_date=D(2026, 6, 20), post_date=D(2026, 6, 21)),
    dict(carrier="C2", issue_category="824A Received - Reject", issue_owner="Customer",
         invoice_id="i5", amount=Decimal("2"), currency="USD", days_past_due=31,
         days_since_forwarded=None, forwarded_date=D(2026, 5, 2)),
    dict(carrier="C2", issue_category="824A Received - Reject", issue_owner="Customer",
         invoice_id="i6", amount=Decimal("1.75"), currency="USD", days_past_due=8,
         days_since_forwarded=40, forwarded_date=D(2026, 5, 20), post_date=D(2026, 5, 25)),
]


@pytest.fixture(scope="module")
def ledger(spark):
    filled = [{"forwarded_invoice_id": r["invoice_id"], **r} for r in ROWS]
    rows = [tuple(r.get(name) for name in LEDGER_NAMES) for r in filled]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _aged():
    return [r for r in ROWS if r.get("days_since_forwarded") is not None and r["days_since_forwarded"] > 5]


def _per_invoice(keys):
    groups = collections.defaultdict(list)
    for r in _aged():
        groups[(tuple(r.get(k) for k in keys), r["invoice_id"])].append(r)
    return groups


def _total(amounts):
    known = [a for a in amounts if a is not None]
    return sum(known, Decimal(0)).quantize(Decimal("0.0001")) if known else None


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _monday(day):
    return None if day is None else day - dt.timedelta(days=day.weekday())


def test_carrier_issue_trend_counts_each_invoice_once(ledger):
    keys = ("carrier", "currency", "issue_category")
    out = collections.defaultdict(list)
    for (key, _), rows in _per_invoice(keys).items():
        dates = [
            d for r in rows for d in (r.get("post_date"), r.get("close_date"), r.get("forwarded_date"))
            if d is not None
        ]
        week = _monday(max(dates)) if dates else None
        out[(key[0], key[1], week, key[2])].append(rows[0]["amount"])
    expected = collections.Counter(
        {(*k, len(v), _total(v)): 1 for k, v in out.items()}
    )
    assert _rows(carrier_issue_trend(ledger)) == expected


def test_stuck_invoice_totals_add_each_amount_once(ledger):
    keys = ("carrier", "currency", "issue_category", "issue_owner")
    out = collections.defaultdict(list)
    for (key, _), rows in _per_invoice(keys).items():
        out[key].append(rows[0]["amount"])
    expected = collections.Counter({(*k, len(v), _total(v)): 1 for k, v in out.items()})
    assert _rows(stuck_invoice_totals(ledger)) == expected


def _bucket(days):
    if days is None or days < 0:
        return None
    for low, high, label in ((0, 7, "0-7"), (8, 30, "8-30"), (31, 60, "31-60")):
        if low <= days <= high:
            return label
    return "over 60"


def test_stuck_invoice_aging_buckets_each_invoice(ledger):
    groups = collections.defaultdict(list)
    for r in _aged():
        key = (r.get("issue_owner"), r.get("issue_category"), _bucket(r.get("days_past_due")))
        groups[(key, r["invoice_id"])].append(r)
    out = collections.defaultdict(list)
    for (key, _), rows in groups.items():
        out[key].append((rows[0]["amount"], max((r.get("days_past_due") for r in rows), default=None)))
    expected = collections.Counter(
        {
            (*k, len(v), _total([a for a, _ in v]), max((d for _, d in v if d is not None), default=None)): 1
            for k, v in out.items()
        }
    )
    assert _rows(stuck_invoice_aging(ledger)) == expected
