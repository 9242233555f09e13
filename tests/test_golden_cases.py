"""Small hand-derived cases for the classification rules, precedence, overrides and accounting.

Unless a case says otherwise: the run date is 2024-03-20, there is one open invoice of
100.0000 EUR due 2024-03-10 with one payment request created 2024-03-01, and every other table
is empty.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from conftest import AS_OF, INV, close, invoice, make_sources, money, override, post, request, ts
from settlewatch.plans.ledger import issue_ledger
from settlewatch.plans.reports import customer_report, provider_report, summary_report


def ledger_rows(spark, **tables):
    tables.setdefault("invoices", [invoice()])
    tables.setdefault("payment_requests", [request()])
    return issue_ledger(make_sources(spark, **tables), AS_OF).collect()


def one(rows):
    assert len(rows) == 1, rows
    return rows[0]


def test_no_messages(spark):
    r = one(ledger_rows(spark))
    assert r.issue_category == "No 824A OR 824B Received"
    assert r.issue_owner == "Customer"
    assert r.payment_state == "Forwarded"
    assert (r.days_past_due, r.days_since_forwarded) == (10, 19)
    assert (r.post_received, r.close_received) == ("NO", "NO")
    assert r.forwarded_invoice_id == INV[7:23]
    assert r.forwarded_info == "Filename: 810_1 - ISA: 101"
    assert (r.business_unit, r.booking_key, r.review_remarks, r.reviewed_by) == ("", "", "", "")
    assert r.reviewed_at is None


def test_reject_with_reason(spark):
    r = one(ledger_rows(spark, post_confirmations=[post(result_type="Reject", error_message="bad vendor")]))
    assert r.issue_category == "824A Received - Reject"
    assert r.issue_owner == "Customer"
    assert r.post_action == "Reject - bad vendor"


def test_reject_without_reason_has_null_action(spark):
    r = one(ledger_rows(spark, post_confirmations=[post(result_type="Reject")]))
    assert r.issue_category == "824A Received - Reject"
    assert r.post_action is None


def test_accept_beats_later_reject(spark):
    posts = [post(feed_id=1, result_type="Accept"), post(feed_id=2, result_type="Reject", file_name="824A_2")]
    r = one(ledger_rows(spark, post_confirmations=posts))
    assert r.issue_category == "824A Accept 824B Not Received"
    assert r.issue_owner == "Provider"


def test_latest_of_two_rejects(spark):
    posts = [
        post(feed_id=1, result_type="Reject", file_name="824A_1", error_message="old"),
        post(feed_id=2, result_type="Reject", file_name="824A_2", error_message="new"),
    ]
    r = one(ledger_rows(spark, post_confirmations=posts))
    assert r.post_action == "Reject - new"


def test_reject_then_payment_counts_as_accept(spark):
    r = one(
        ledger_rows(
            spark,
            post_confirmations=[post(result_type="Reject")],
            close_confirmations=[close()],
        )
    )
    assert r.issue_category == "824B Not Loaded"
    assert r.issue_owner == "Provider"
    assert r.post_action == "Accept"


def test_provider_error_without_824a(spark):
    errors = [{"invoice_id": INV, "file_name": "824B_1", "error_message": "Mismatch in amount"}]
    r = one(ledger_rows(spark, close_confirmations=[close()], payment_errors=errors))
    assert r.issue_category == "824B Validation Error"
    assert r.issue_owner == "Provider"
    assert r.close_info is None  # the 824B text uses the 824A's interchange number


def test_customer_error_uses_824a_isa(spark):
    errors = [{"invoice_id": INV, "file_name": "824B_1", "error_message": "unknown invoice"}]
    r = one(
        ledger_rows(
            spark,
            post_confirmations=[post(isa="111")],
            close_confirmations=[close(isa="222")],
            payment_errors=errors,
        )
    )
    assert r.issue_category == "824B Validation Error"
    assert r.issue_owner == "Customer"
    assert r.close_info == "Filename: 824B_1 - ISA: 111"


def test_two_checks_double_count_in_summary(spark):
    closes = [close(feed_id=1, check_number="A"), close(feed_id=2, check_number="B", file_name="824B_2")]
    sources = make_sources(
        spark, invoices=[invoice()], payment_requests=[request()], close_confirmations=closes
    )
    ledger = issue_ledger(sources, AS_OF)
    assert ledger.count() == 2
    s = one(summary_report(ledger).collect())
    assert s.invoice_count == 2
    assert s.invoice_amount == money(200)


def test_null_result_type_overrules_reject(spark):
    posts = [post(feed_id=1, result_type="Reject"), post(feed_id=2, result_type=None, file_name="824A_2")]
    r = one(ledger_rows(spark, post_confirmations=posts))
    assert r.issue_category is None
    assert r.payment_state is None
    assert r.post_action is None
    assert r.issue_owner == "Customer"


def test_pending_one_day_past_due_is_kept(spark):
    rows = ledger_rows(
        spark,
        invoices=[invoice(due_at=ts("2024-03-19 00:00:00"))],
        post_confirmations=[post(result_type="Pending")],
    )
    assert one(rows).issue_category is None


@pytest.mark.parametrize("due, kept", [("2024-03-19 23:59:00", False), ("2024-03-18 00:00:00", True)])
def test_accept_grace_period(spark, due, kept):
    rows = ledger_rows(spark, invoices=[invoice(due_at=ts(due))], post_confirmations=[post()])
    assert (len(rows) == 1) is kept


def test_no_grace_for_unanswered(spark):
    rows = ledger_rows(spark, invoices=[invoice(due_at=ts("2024-03-19 00:00:00"))])
    assert one(rows).days_past_due == 1


@pytest.mark.parametrize(
    "inv",
    [invoice(due_at=ts("2024-03-20 00:00:00")), invoice(status="Closed"), invoice(status=" open")],
)
def test_out_of_scope(spark, inv):
    assert ledger_rows(spark, invoices=[inv]) == []


def test_no_request_is_out_of_scope(spark):
    assert ledger_rows(spark, payment_requests=[]) == []


@pytest.mark.parametrize("status", ["open", "OPEN", "Open ", "open  "])
def test_status_spellings(spark, status):
    assert one(ledger_rows(spark, invoices=[invoice(status=status)])).issue_category


def test_report_age_boundary(spark):
    reqs = [
        request(invoice_id=INV, file_created_at=ts("2024-03-15 00:00:00")),
        request(feed_id=2, invoice_id="INV0001" + "0000000000000002", file_created_at=ts("2024-03-14 23:59:00")),
    ]
    invs = [invoice(), invoice(invoice_id="INV0001" + "0000000000000002")]
    sources = make_sources(spark, invoices=invs, payment_requests=reqs)
    ledger = issue_ledger(sources, AS_OF)
    ages = sorted(r.days_since_forwarded for r in ledger.collect())
    assert ages == [5, 6]
    detail = customer_report(ledger).collect()
    assert [r.invoice_id for r in detail] == ["INV0001" + "0000000000000002"]


def test_latest_request_by_id_not_time(spark):
    reqs = [
        request(feed_id=1, file_created_at=ts("2024-03-18 00:00:00"), file_name="810_1"),
        request(feed_id=2, file_created_at=ts("2024-03-01 00:00:00"), file_name="810_2"),
    ]
    r = one(ledger_rows(spark, payment_requests=reqs))
    assert r.days_since_forwarded == 19
    assert r.forwarded_info.startswith("Filename: 810_2")


def test_request_copies(spark):
    same = ledger_rows(spark, payment_requests=[request(), request()])
    assert len(same) == 1
    differing = ledger_rows(spark, payment_requests=[request(), request(request_currency="USD")])
    assert len(differing) == 2
    assert differing[0] == differing[1]


def test_older_override_of_current_category_applies(spark):
    ovrs = [
        override(reviewed_at=ts("2024-03-10 00:00:00"), owner_override="Provider", review_remarks="old"),
        override(
            issue_category="824B Not Loaded", reviewed_at=ts("2024-03-18 00:00:00"), review_remarks="new"
        ),
    ]
    r = one(ledger_rows(spark, review_overrides=ovrs))
    assert r.issue_owner == "Provider"
    assert r.review_remarks == "old"


def test_only_newest_override_category_changes(spark):
    closes = [close(feed_id=1, check_number="A"), close(feed_id=2, check_number="B", file_name="824B_2")]
    errors = [{"invoice_id": INV, "file_name": "824B_2", "error_message": "unknown invoice"}]
    ovrs = [
        override(issue_category="824B Not Loaded", reviewed_at=ts("2024-03-10 00:00:00"), review_remarks="a"),
        override(issue_category="824B Validation Error", reviewed_at=ts("2024-03-11 00:00:00"), review_remarks="b"),
    ]
    rows = ledger_rows(spark, close_confirmations=closes, payment_errors=errors, review_overrides=ovrs)
    by_cat = {r.issue_category: r for r in rows}
    assert by_cat["824B Validation Error"].review_remarks == "b"
    assert by_cat["824B Not Loaded"].review_remarks == ""


@pytest.mark.parametrize("owner", ["Carrier", None])
def test_other_owner_only_in_summary(spark, owner):
    sources = make_sources(
        spark,
        invoices=[invoice()],
        payment_requests=[request()],
        review_overrides=[override(owner_override=owner)],
    )
    ledger = issue_ledger(sources, AS_OF)
    assert one(summary_report(ledger).collect()).issue_owner == owner
    assert one(customer_report(ledger).collect()).carrier == "No Records"
    assert one(provider_report(ledger).collect()).carrier == "No Records"


def test_dated_override_beats_undated(spark):
    ovrs = [
        override(reviewed_at=None, review_remarks="undated"),
        override(reviewed_at=ts("2024-01-01 00:00:00"), review_remarks="dated"),
    ]
    assert one(ledger_rows(spark, review_overrides=ovrs)).review_remarks == "dated"


def test_override_beats_reassignment(spark):
    posts = [post(feed_id=1, result_type="Accept"), post(feed_id=2, result_type="Reject", file_name="824A_2")]
    ovrs = [override(issue_category="824a accept 824b not received ", owner_override="customer")]
    r = one(ledger_rows(spark, post_confirmations=posts, review_overrides=ovrs))
    assert r.issue_owner == "Customer"


def accounting_tables(tag="Accept|BK1", allocations=True, second_bill=False):
    pay = "PPX2091" + "0000000000000001"
    bills = [{"bill_id": "FB1", "business_unit": None, "account_number": None, "vendor_number": None}]
    payer = [{"invoice_id": pay, "bill_id": "FB1", "booking_tag": tag}]
    allocs = [{"bill_id": "FB1", "company_code": None}] if allocations else []
    if second_bill:
        bills.append({"bill_id": "FB2", "business_unit": "BU2", "account_number": "A2", "vendor_number": "V2"})
        payer.append({"invoice_id": pay, "bill_id": "FB2", "booking_tag": "Accept|BK2"})
        allocs.append({"bill_id": "FB2", "company_code": "CO2"})
    return {
        "invoice_ext": [{"invoice_id": INV, "node_id": 10}, {"invoice_id": pay, "node_id": 11}],
        "invoice_master": [{"master_node_id": 10, "node_id": 11, "env_type": "payment"}],
        "payer_details": payer,
        "freight_bills": bills,
        "cost_allocations": allocs,
    }


def test_full_accounting_chain(spark):
    r = one(ledger_rows(spark, **accounting_tables()))
    assert r.booking_key == "BK1"
    assert r.business_unit is None
    assert (r.account_number, r.vendor_number, r.company_code) == ("", "", "")


def test_broken_chain_leaves_blanks(spark):
    r = one(ledger_rows(spark, **accounting_tables(allocations=False)))
    assert (r.booking_key, r.business_unit, r.account_number, r.vendor_number, r.company_code) == (
        "", "", "", "", ""
    )


def test_two_bills_pick_lowest_bill(spark):
    r = one(ledger_rows(spark, **accounting_tables(second_bill=True)))
    assert r.booking_key == "BK1"


@pytest.mark.parametrize(
    "tag, key", [("Accept|Accept|BK1", "BK1"), ("ACCEPT|BK2", "BK2"), ("Reject|BK3", ""), (None, "")]
)
def test_booking_key_variants(spark, tag, key):
    assert one(ledger_rows(spark, **accounting_tables(tag=tag))).booking_key == key


def test_reject_without_file_name(spark):
    # A made-up 824A row whose file name is missing: it exists but does not count as received.
    r = one(ledger_rows(spark, post_confirmations=[post(result_type="Reject", error_message="x", file_name=None)]))
    assert r.issue_category == "No 824A OR 824B Received"
    assert r.post_received == "NO"
    assert r.post_action == "Reject - x"


def test_no_invoices_gives_placeholders(spark):
    sources = make_sources(spark)
    ledger = issue_ledger(sources, AS_OF)
    assert summary_report(ledger).collect() == []
    for report in (customer_report(ledger), provider_report(ledger)):
        r = one(report.collect())
        assert (r.carrier, r.invoice_id, r.forwarded_invoice_id) == ("No Records", "", "")
        assert all(v is None for k, v in r.asDict().items() if k not in ("carrier", "invoice_id", "forwarded_invoice_id"))


@pytest.mark.parametrize(
    "tables",
    [
        {"invoices": [invoice(carrier=None)]},
        {
            "close_confirmations": [close()],
            "payment_errors": [{"invoice_id": INV, "file_name": "824B_1", "error_message": "e" * 501}],
        },
    ],
)
def test_violations_fail_the_run(spark, tables):
    with pytest.raises(PySparkException):
        ledger_rows(spark, **tables)
