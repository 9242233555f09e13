"""Scalar helpers and canonical spellings on small made-up rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from settlewatch.functions import (
    age_in_days,
    booking_key,
    canonicalize,
    file_info,
    format_report_date,
    matches_prefix,
    received_flag,
    short_invoice_id,
)
from settlewatch.functions.canonical import canonical_spellings


def values(spark, expr, rows, schema="v string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_matches_prefix(spark):
    rows = [("MISMATCH check total",), (" mismatch in amount",), ("Amount mismatch",),
            ("invoice has multiple states: 2",), (None,)]
    got = values(spark, matches_prefix("v", ("Invoice has multiple states", "mismatch")), rows)
    assert got == [True, False, False, True, None]


def test_booking_key(spark):
    rows = [("Accept|Accept|BK1",), ("ACCEPT|BK2",), ("Reject|BK3",), ("BK4",), (None,), ("x accept|y",)]
    assert values(spark, booking_key("v"), rows) == ["BK1", "BK2", "", "", "", "x y"]


def test_short_invoice_id(spark):
    rows = [("INV0001" + "1234567890123456",), ("INV0001",), ("ABCDEFGH",), ("ÄÖÜ1234äöü567890123456",)]
    assert values(spark, short_invoice_id("v"), rows) == ["1234567890123456", "", "H", "äöü567890123456"]


def test_file_info_and_received(spark):
    rows = [("f1", "9"), (None, "9"), ("", None)]
    df = spark.createDataFrame(rows, "f string, i string")
    got = df.select(file_info("f", "i"), received_flag("f")).collect()
    assert [tuple(r) for r in got] == [("Filename: f1 - ISA: 9", "YES"), (None, "NO"), (None, "YES")]


def test_dates(spark):
    rows = [(dt.datetime(2026, 6, 30, 23, 59),), (dt.datetime(2026, 7, 2, 0, 0),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(age_in_days("t", dt.date(2026, 7, 1)), format_report_date(F.to_date("t"))).collect()
    assert [tuple(r) for r in got] == [(1, "06-30-2026"), (-1, "07-02-2026"), (None, None)]


def test_canonical_spelling(spark):
    spell = canonical_spellings()["post_confirmations.result_type"]
    rows = [("accept",), ("REJECT ",), (" Accept",), ("Pending",), (None,)]
    assert values(spark, canonicalize("v", spell), rows) == ["Accept", "Reject", " Accept", "Pending", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["open", "OPEN ", " open", "Open", "Closed", "x", ""]), min_size=1, max_size=6))
def test_canonical_mapping_is_idempotent(spark, raw):
    spell = canonical_spellings()["invoices.status"]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    once = df.select(canonicalize("v", spell).alias("v"))
    twice = once.select(canonicalize("v", spell).alias("v"))
    assert once.collect() == twice.collect()
