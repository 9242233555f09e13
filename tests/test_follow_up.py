"""Follow-up lists on small made-up rows, and how they fit the reports on whole tables."""

from __future__ import annotations

from settlewatch import jobs
from settlewatch.plans import follow_up

from conftest import AS_OF, INV, close, invoice, make_sources, money, post, request, ts


def test_coverage_names_the_first_reason(spark):
    # Made-up invoices: never sent, accepted and one day late, sent yesterday, and stuck.
    late = ts("2024-03-19 00:00:00")
    sources = make_sources(
        spark,
        invoices=[invoice(invoice_id=i) for i in ("never", "recent", "stuck", "undated")]
        + [invoice(invoice_id="grace", due_at=late), invoice(invoice_id="paid", status="Closed")],
        payment_requests=[
            request(invoice_id="recent", file_created_at=late),
            request(invoice_id="stuck"),
            request(invoice_id="grace"),
            request(invoice_id="undated", file_created_at=None),
        ],
        post_confirmations=[post(invoice_id="grace")],
    )
    found = {r.invoice_id: (r.coverage, r.days_past_due) for r in follow_up.past_due_coverage(sources, AS_OF).collect()}
    assert found == {
        "never": ("never forwarded", 10),
        "recent": ("recently forwarded", 10),
        "undated": ("recently forwarded", 10),
        "stuck": ("reported", 10),
        "grace": ("in grace", 1),
    }


def test_accounting_gaps_name_the_farthest_break(spark):
    # Made-up chains that stop at each link; "two" has two copies, of which one gets farther.
    names = ("none", "node", "copy", "payer", "bill", "alloc", "whole", "two")
    nodes = {n: i for i, n in enumerate(names) if n != "none"}
    copied = [n for n in names[3:]]
    sources = make_sources(
        spark,
        invoices=[invoice(invoice_id=n) for n in names],
        payment_requests=[request(invoice_id=n) for n in names],
        invoice_ext=[{"invoice_id": n, "node_id": i} for n, i in nodes.items()]
        + [{"invoice_id": f"{n}-copy", "node_id": 100 + nodes[n]} for n in copied],
        invoice_master=[{"master_node_id": i, "node_id": 100 + i, "env_type": "Payment"} for n, i in nodes.items() if n != "node"]
        + [{"master_node_id": nodes["two"], "node_id": 999, "env_type": "payment "}]
        + [{"master_node_id": nodes["node"], "node_id": 998, "env_type": "Audit"}],
        payer_details=[{"invoice_id": f"{n}-copy", "bill_id": n} for n in copied if n != "payer"],
        freight_bills=[{"bill_id": n} for n in ("alloc", "whole", "whole")],
        cost_allocations=[{"bill_id": n} for n in ("bill", "whole")],
    )
    found = [(r.invoice_id, r.missing_link) for r in follow_up.accounting_gaps(sources, AS_OF).collect()]
    assert sorted(found) == sorted(
        [("none", "invoice node"), ("node", "payment copy"), ("copy", "copy id"), ("payer", "payer detail"),
         ("bill", "freight bill"), ("alloc", "cost allocation"), ("two", "freight bill")]
    )


def test_payments_are_compared_per_invoice(spark):
    # Made-up payments of invoices over 100 EUR.
    paid = {
        "settled": [("1", 60, "EUR", 1), ("1", 40, "EUR", 2), ("1", 40, "EUR", 2), (None, 60.009, "EUR", 1)],
        "short": [("1", 99.99, "EUR", 1)],
        "over": [("1", 60, "EUR", 1), ("2", 60, "EUR", 1)],
        "other": [("1", 50, "EUR", 1), ("2", 50, "USD", 1)],
        "unknown": [("1", None, "USD", 1)],
        "stranger": [("1", 100, "EUR", 1)],
    }
    sources = make_sources(
        spark,
        invoices=[invoice(invoice_id=i) for i in (*list(paid)[:-1], "unpaid")],
        close_confirmations=[
            close(invoice_id=i, check_number=c, paid_amount=money(a), paid_currency=m, feed_id=f)
            for i, rows in paid.items()
            for c, a, m, f in rows
        ],
    )
    found = {r.invoice_id: tuple(r)[4:] for r in follow_up.payment_reconciliation(sources).collect()}
    assert found == {
        "settled": (2, money("100.009"), money("0.009"), "settled"),
        "short": (1, money("99.99"), money("-0.01"), "short"),
        "over": (2, money(120), money(20), "over"),
        "other": (2, None, None, "other currency"),
        "unknown": (1, None, None, "unknown"),
    }


def test_unmatched_messages_get_their_first_problem(spark):
    error = {"invoice_id": INV, "file_name": "824B_1", "error_message": "x"}
    sources = make_sources(
        spark,
        invoices=[invoice(), invoice(invoice_id="quiet")],
        payment_requests=[request(), request(invoice_id="gone"), request(invoice_id="gone")],
        post_confirmations=[post(), post(invoice_id=None), post(invoice_id="quiet")],
        close_confirmations=[close(), close(invoice_id="quiet", file_name=None)],
        payment_errors=[error, error | {"file_name": "lost"}, error | {"invoice_id": "quiet", "file_name": None}],
    )
    assert {tuple(r) for r in follow_up.unmatched_messages(sources).collect()} == {
        ("payment_requests", "810_1", "gone", "unknown invoice", 2),
        ("post_confirmations", "824A_1", None, "no invoice id", 1),
        ("post_confirmations", "824A_1", "quiet", "never forwarded", 1),
        ("close_confirmations", None, "quiet", "never forwarded", 1),
        ("payment_errors", "lost", INV, "unknown file", 1),
        ("payment_errors", None, "quiet", "unknown file", 1),
    }


def test_lists_complete_the_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"

    def ids(df):
        return {r.invoice_id for r in df.select("invoice_id").distinct().collect()}

    forwarded = ids(jobs.forwarded_past_due(spark, folder))
    complete = ids(jobs.accounting_lookup(spark, folder)) & forwarded
    gaps = ids(jobs.accounting_gaps(spark, folder))
    assert gaps and not gaps & complete and gaps | complete == forwarded
    coverage = jobs.past_due_coverage(spark, folder)
    assert coverage.count() == jobs.open_past_due(spark, folder).count()
    assert ids(coverage.where("coverage = 'reported'")) == ids(jobs.aged_issues(spark, folder))
