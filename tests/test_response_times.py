"""Carrier response times against an exact computation in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from settlewatch.plans.response_times import carrier_response_times
from settlewatch.schemas import SOURCE_SCHEMAS
from settlewatch.sources import read_sources
from settlewatch.sources.scan import sources_from_frames

T = dt.datetime


def _latest_request_times(requests):
    groups = collections.defaultdict(list)
    for r in requests:
        if r["invoice_id"] is not None:
            groups[r["invoice_id"]].append(r)
    out = {}
    for invoice, rows in groups.items():
        ids = [r["feed_id"] for r in rows if r["feed_id"] is not None]
        top = [r for r in rows if r["feed_id"] == max(ids)] if ids else rows
        times = [r["file_created_at"] for r in top if r["file_created_at"] is not None]
        out[invoice] = max(times) if times else None
    return out


def _first_answer(feed, requested):
    out = {}
    for r in feed:
        at, asked = r["file_created_at"], requested.get(r["invoice_id"])
        if at is not None and asked is not None and at >= asked:
            out[r["invoice_id"]] = min(at, out.get(r["invoice_id"], at))
    return out


def _rank_value(values, share):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(share * len(ordered)) - 1)] if ordered else None


def expected_times(tables):
    requested = _latest_request_times(tables["payment_requests"])
    carriers = collections.defaultdict(set)
    for r in tables["invoices"]:
        carriers[r["invoice_id"]].add(r["carrier"])
    posts = _first_answer(tables["post_confirmations"], requested)
    closes = _first_answer(tables["close_confirmations"], requested)
    groups = collections.defaultdict(lambda: ([], [], []))
    for invoice, asked in requested.items():
        month = None if asked is None else asked.date().replace(day=1)
        post = posts.get(invoice)
        close = closes.get(invoice)
        for carrier in carriers.get(invoice) or {None}:
            count, post_days, close_days = groups[(carrier, month)]
            count.append(1)
            if post is not None:
                post_days.append((post.date() - asked.date()).days)
            if close is not None:
                close_days.append((close.date() - asked.date()).days)
    return collections.Counter(
        (
            carrier,
            month,
            len(count),
            len(post_days),
            _rank_value(post_days, 0.5),
            _rank_value(post_days, 0.9),
            len(close_days),
            _rank_value(close_days, 0.5),
            _rank_value(close_days, 0.9),
        )
        for (carrier, month), (count, post_days, close_days) in groups.items()
    )


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _tables(sources):
    names = ("invoices", "payment_requests", "post_confirmations", "close_confirmations")
    return {name: [r.asDict() for r in getattr(sources, name).collect()] for name in names}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_exact_computation_on_the_tables(spark, data_root, scale):
    sources = read_sources(spark, f"{data_root}/{scale}")
    result = _rows(carrier_response_times(sources))
    assert result and result == expected_times(_tables(sources))


def test_odd_made_up_rows(spark):
    # Made-up feeds: a resent request whose older answer must not count, copies of the top id
    # with different times, a request without any answer, null ids and times, an invoice with
    # two carrier rows and a request for an unknown invoice.
    def frame(name, rows):
        schema = SOURCE_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    invoices = [
        {"invoice_id": "A", "carrier": "C1"},
        {"invoice_id": "B", "carrier": "C1"},
        {"invoice_id": "C", "carrier": "C2"},
        {"invoice_id": "C", "carrier": "C3"},
        {"invoice_id": "D", "carrier": "C2"},
    ]
    requests = [
        {"feed_id": 1, "invoice_id": "A", "file_created_at": T(2026, 1, 2)},
        {"feed_id": 5, "invoice_id": "A", "file_created_at": T(2026, 1, 20)},
        {"feed_id": 2, "invoice_id": "B", "file_created_at": T(2026, 1, 5)},
        {"feed_id": 2, "invoice_id": "B", "file_created_at": T(2026, 1, 7)},
        {"feed_id": 3, "invoice_id": "C", "file_created_at": T(2026, 2, 27, 23)},
        {"feed_id": 4, "invoice_id": "D", "file_created_at": None},
        {"feed_id": 6, "invoice_id": None, "file_created_at": T(2026, 1, 1)},
        {"feed_id": 7, "invoice_id": "Z", "file_created_at": T(2026, 3, 1)},
    ]
    posts = [
        {"feed_id": 1, "invoice_id": "A", "file_created_at": T(2026, 1, 3)},
        {"feed_id": 2, "invoice_id": "A", "file_created_at": T(2026, 1, 25)},
        {"feed_id": 3, "invoice_id": "A", "file_created_at": T(2026, 1, 22)},
        {"feed_id": 4, "invoice_id": "B", "file_created_at": T(2026, 1, 7)},
        {"feed_id": 5, "invoice_id": "C", "file_created_at": T(2026, 3, 1, 1)},
        {"feed_id": 6, "invoice_id": "C", "file_created_at": None},
        {"feed_id": 7, "invoice_id": "D", "file_created_at": T(2026, 1, 9)},
    ]
    closes = [
        {"feed_id": 1, "invoice_id": "A", "file_created_at": T(2026, 2, 1)},
        {"feed_id": 2, "invoice_id": "B", "file_created_at": T(2026, 1, 6)},
        {"feed_id": 3, "invoice_id": "Z", "file_created_at": T(2026, 3, 2)},
    ]
    tables = {
        "invoices": invoices,
        "payment_requests": requests,
        "post_confirmations": posts,
        "close_confirmations": closes,
    }
    frames = {name: frame(name, []) for name in SOURCE_SCHEMAS}
    frames.update({name: frame(name, rows) for name, rows in tables.items()})
    sources = sources_from_frames(frames)
    expected = expected_times(_tables(sources))
    assert _rows(carrier_response_times(sources)) == expected
    january = [row for row in expected if row[0] == "C1"]
    assert january == [("C1", dt.date(2026, 1, 1), 2, 2, 0, 2, 1, 12, 12)]
