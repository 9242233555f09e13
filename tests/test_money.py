"""Lists about money: amounts owed, invoices billed twice and what became of rejects."""

from __future__ import annotations

import datetime as dt

import pytest

from settlewatch import jobs
from settlewatch.plans import money as plans
from settlewatch.sources import scan_source

from conftest import AS_OF, close, invoice, make_sources, money, post, request, ts


def test_accruals_lower_amounts_by_comparable_payments(spark):
    # Made-up open invoices over 100 EUR; only "chained" has a complete accounting chain.
    sources = make_sources(
        spark,
        invoices=[
            invoice(invoice_id="chained"),
            invoice(invoice_id="part"),
            invoice(invoice_id="early", due_at=ts("2024-03-20 00:00:00"), status="open "),
            invoice(invoice_id="dollar"),
            invoice(invoice_id="blank", amount=None),
            invoice(invoice_id="nowhere", currency=None, amount=None),
            invoice(invoice_id="done", status="Closed"),
        ],
        close_confirmations=[
            close(invoice_id="chained", paid_amount=money(130)),
            close(invoice_id="part", paid_amount=money(40)),
            close(invoice_id="dollar", paid_currency="USD"),
        ],
        invoice_ext=[{"invoice_id": "chained", "node_id": 1}, {"invoice_id": "copy", "node_id": 2}],
        invoice_master=[{"master_node_id": 1, "node_id": 2, "env_type": "payment"}],
        payer_details=[{"invoice_id": "copy", "bill_id": "b"}],
        freight_bills=[{"bill_id": "b"}],
        cost_allocations=[{"bill_id": "b", "company_code": c} for c in ("C2", "C1")],
    )
    assert {tuple(r) for r in plans.month_end_accruals(sources, AS_OF).collect()} == {
        ("C1", None, "EUR", 1, money(-30), money(-30), 0),
        ("", "", "EUR", 4, money(260), money(160), 2),
        ("", "", None, 1, money(0), money(0), 1),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_accruals_count_every_open_invoice(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    counted = jobs.month_end_accruals(spark, path).selectExpr("sum(invoice_count)").first()[0]
    assert counted == scan_source(spark, path, "invoices").where("lower(rtrim(status)) = 'open'").count() > 0


def test_double_bills_need_the_same_carrier_and_number(spark):
    sources = make_sources(
        spark,
        invoices=[
            invoice(invoice_id="a", invoice_key="k1 "),
            invoice(invoice_id="b", carrier="car1", amount=None, status=None),
            invoice(invoice_id="c", amount=money(-1)),
            invoice(invoice_id="d", status="CANCELLED "),
            invoice(invoice_id="e", carrier="CAR2"),
            *[invoice(invoice_id=f"n{i}", invoice_key=k) for i, k in enumerate((None, None, "  ", "", "É", "é"))],
        ],
        close_confirmations=[close(invoice_id="a")] * 2 + [close(invoice_id=None)],
    )
    found = [(r.invoice_id, r.group_id, r.paid, r.group_size, r.group_paid) for r in plans.double_billed_invoices(sources).collect()]
    assert sorted(found) == [("a", "a", True, 2, 1), ("b", "a", False, 2, 1)]


def test_reject_outcomes_follow_each_reject(spark):
    def at(day, minute=0):
        return ts("2024-03-01 10:00:00") + dt.timedelta(days=day, minutes=minute)

    def reject(name, when, **kw):
        return post(invoice_id=name, file_created_at=when, result_type="reject ", error_message="r", **kw)

    sources = make_sources(
        spark,
        post_confirmations=[
            *[reject("resent", at(0))] * 2,
            post(invoice_id="resent", file_created_at=at(0, 30)),
            reject("late", at(0)),
            post(invoice_id="late", file_created_at=at(3)),
            post(invoice_id="late", file_created_at=at(9)),
            reject("again", at(0)),
            reject("again", at(0), feed_id=2),
            reject("still", at(0)),
            post(invoice_id="still", file_created_at=at(0)),
            reject("undated", None),
            reject(None, at(0)),
        ],
        payment_requests=[
            request(invoice_id="resent", file_created_at=at(0, 30)),
            request(invoice_id="late", file_created_at=at(4)),
            request(invoice_id="again", file_created_at=at(2)),
            request(invoice_id="still", file_created_at=at(0)),
        ],
    )
    assert [tuple(r) for r in plans.reject_outcomes(sources).collect()] == [("r", 4, 5, 1, 1, 2, 1, 1.5)]
