"""The accounting pick with bills reduced first equals the pick from every complete chain."""

from __future__ import annotations

import collections

from settlewatch.config import DEFAULT_REPORT_DATE
from settlewatch.operators.joins import accounting_lookup
from settlewatch.operators.updates import accounting_fields
from settlewatch.plans.ledger import accounting_for
from settlewatch.schemas import SOURCE_SCHEMAS
from settlewatch.sources import read_sources


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def _picks(spark, tables, first_per_bill):
    chains = accounting_lookup(*tables, first_per_bill=first_per_bill)
    return collections.Counter(tuple(r) for r in accounting_fields(chains).collect())


def test_reduced_bills_pick_the_same_chain(spark):
    # Small made-up chains: a bill shared by three invoices, repeated and null allocations,
    # null bill fields, two payment copies of one invoice and one broken chain.
    ext = _frame(
        spark,
        "invoice_ext",
        [("A", 1), ("B", 2), ("C", 3), ("D", 4), ("A-copy", 11), ("B-copy", 12),
         ("C-copy", 13), ("A-copy2", 14), ("D-copy", 15), (None, 16)],
    )
    master = _frame(
        spark,
        "invoice_master",
        [(1, 11, "Payment"), (1, 14, "Payment"), (2, 12, "Payment"), (3, 13, "Payment"),
         (4, 15, "Payment"), (1, 16, "Other"), (2, 12, "Payment")],
    )
    payer = _frame(
        spark,
        "payer_details",
        [("A-copy", "bill-1", "Accept|x|"), ("A-copy2", "bill-1", None), ("A-copy2", "bill-2", "t"),
         ("B-copy", "bill-1", "Reject"), ("B-copy", "bill-1", "Reject"), ("C-copy", "bill-1", None),
         ("D-copy", "bill-9", "Accept|")],
    )
    bills = _frame(
        spark,
        "freight_bills",
        [("bill-1", "BU2", "acc", None), ("bill-1", None, "acc", "v"), ("bill-1", "BU1", None, "v"),
         ("bill-2", "BU0", "a0", "v0")],
    )
    allocs = _frame(
        spark,
        "cost_allocations",
        [("bill-1", None), ("bill-1", "CC2"), ("bill-1", "CC1"), ("bill-1", "CC1"),
         ("bill-2", None), ("bill-9", "CC9")],
    )
    tables = (ext, master, payer, bills, allocs)
    full = _picks(spark, tables, first_per_bill=False)
    assert _picks(spark, tables, first_per_bill=True) == full
    assert {row[0] for row in full} == {"A", "B", "C"}


def test_reduced_bills_match_every_chain_on_the_tables(spark, data_root):
    sources = read_sources(spark, f"{data_root}/sf0.01")
    tables = (
        sources.invoice_ext,
        sources.invoice_master,
        sources.payer_details,
        sources.freight_bills,
        sources.cost_allocations,
    )
    full = _picks(spark, tables, first_per_bill=False)
    assert full and _picks(spark, tables, first_per_bill=True) == full
    in_scope = collections.Counter(
        tuple(r) for r in accounting_for(sources, DEFAULT_REPORT_DATE).collect()
    )
    assert set(in_scope) <= set(full)
