"""Declared schemas of the sources, the issue ledger and the published reports."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(19, 4)
ID = T.LongType()
DAYS = T.IntegerType()
DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_MESSAGE = (("invoice_id", S), ("file_name", S), ("file_created_at", TS), ("isa", S))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "invoices": _struct(
        ("invoice_id", S),
        ("invoice_key", S),
        ("carrier", S),
        ("status", S),
        ("due_at", TS),
        ("amount", MONEY),
        ("currency", S),
    ),
    "payment_requests": _struct(
        ("feed_id", ID), *_MESSAGE, ("transaction_key", S), ("request_currency", S)
    ),
    "post_confirmations": _struct(
        ("feed_id", ID), *_MESSAGE, ("result_type", S), ("error_message", S)
    ),
    "close_confirmations": _struct(
        ("feed_id", ID),
        *_MESSAGE,
        ("check_number", S),
        ("paid_amount", MONEY),
        ("paid_currency", S),
    ),
    "payment_errors": _struct(("invoice_id", S), ("file_name", S), ("error_message", S)),
    "review_overrides": _struct(
        ("invoice_id", S),
        ("issue_category", S),
        ("owner_override", S),
        ("review_remarks", S),
        ("reviewed_by", S),
        ("reviewed_at", TS),
    ),
    "invoice_ext": _struct(("invoice_id", S), ("node_id", ID)),
    "invoice_master": _struct(("master_node_id", ID), ("node_id", ID), ("env_type", S)),
    "payer_details": _struct(("invoice_id", S), ("bill_id", S), ("booking_tag", S)),
    "freight_bills": _struct(
        ("bill_id", S), ("business_unit", S), ("account_number", S), ("vendor_number", S)
    ),
    "cost_allocations": _struct(("bill_id", S), ("company_code", S)),
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)

# All stored tables: the sources of the reports, and the invoices' status history.
STORED_SCHEMAS: dict[str, T.StructType] = SOURCE_SCHEMAS | {
    "invoice_status_changes": _struct(("change_id", ID), ("invoice_id", S), ("status", S), ("changed_at", TS)),
}

# The three message feeds and the columns that form a feed's "latest message" group.
FEED_GROUPS: dict[str, tuple[str, ...]] = {
    "payment_requests": ("invoice_id",),
    "post_confirmations": ("invoice_id", "result_type"),
    "close_confirmations": ("invoice_id", "check_number"),
}

# The issue ledger: name, type, maximum length for strings (None: unlimited), required.
LEDGER_COLUMNS: tuple[tuple[str, T.DataType, int | None, bool], ...] = (
    ("carrier", S, 250, True),
    ("issue_category", S, 250, False),
    ("issue_owner", S, 250, False),
    ("issue_details", S, 500, False),
    ("days_past_due", DAYS, None, False),
    ("days_since_forwarded", DAYS, None, False),
    ("invoice_id", S, 23, True),
    ("invoice_key", S, 50, False),
    ("amount", MONEY, None, False),
    ("currency", S, 50, False),
    ("forwarded_invoice_id", S, 23, True),
    ("payment_state", S, 250, False),
    ("due_date", DATE, None, False),
    ("forwarded_date", DATE, None, False),
    ("forwarded_info", S, 250, False),
    ("post_received", S, 50, False),
    ("post_date", DATE, None, False),
    ("post_action", S, 250, False),
    ("post_info", S, 250, False),
    ("close_received", S, 250, False),
    ("check_number", S, 100, False),
    ("close_date", DATE, None, False),
    ("close_info", S, 250, False),
    ("business_unit", S, 100, False),
    ("company_code", S, 255, False),
    ("account_number", S, 255, False),
    ("vendor_number", S, 255, False),
    ("booking_key", S, 100, False),
    ("review_remarks", S, 500, False),
    ("reviewed_by", S, 255, False),
    ("reviewed_at", TS, None, False),
)

LEDGER_SCHEMA = T.StructType(
    [T.StructField(name, dtype, not required) for name, dtype, _, required in LEDGER_COLUMNS]
)
LEDGER_NAMES = tuple(name for name, *_ in LEDGER_COLUMNS)

# Detail reports: ledger column and its published header, in report order.
DETAIL_HEADERS: tuple[tuple[str, str], ...] = (
    ("carrier", "SCAC"),
    ("currency", "PAYMT CURRENCY"),
    ("issue_category", "ISSUE CATEGORY"),
    ("issue_details", "ISSUE DETAILS"),
    ("days_past_due", "DAYS (PAST DUE)"),
    ("days_since_forwarded", "DAYS (FORWARDED)"),
    ("forwarded_invoice_id", "INV_ID (810)"),
    ("invoice_key", "INV_KEY (CARRIER)"),
    ("business_unit", "INV BUSINESS UNIT"),
    ("account_number", "ACCOUNT NUMBER"),
    ("vendor_number", "VENDOR NUMBER"),
    ("company_code", "COMPANY CODE"),
    ("amount", "PAYMT REQ AMT"),
    ("due_date", "INV DUE DATE"),
    ("forwarded_date", "PAYMT FORWARDED DATE"),
    ("forwarded_info", "810 FILE INFO"),
    ("post_received", "RECVD 824A?"),
    ("post_date", "824A RECVD DATE"),
    ("post_action", "824A ACT CODE"),
    ("booking_key", "824A BOOKING KEY"),
    ("post_info", "824A FILE INFO"),
    ("close_received", "RECVD 824B?"),
    ("check_number", "Check# In 824B"),
    ("close_date", "824B RECVD DATE"),
    ("close_info", "824B FILE INFO"),
    ("invoice_id", "INV_ID (PROVIDER)"),
    ("payment_state", "PAYMT STATUS"),
    ("review_remarks", "REVIEW REMARKS"),
    ("reviewed_by", "REVIEWED BY"),
    ("reviewed_at", "REVIEWED ON"),
)
DETAIL_COLUMNS = tuple(name for name, _ in DETAIL_HEADERS)
DETAIL_DATE_COLUMNS = ("due_date", "forwarded_date", "post_date", "close_date")

SUMMARY_HEADERS: tuple[tuple[str, str], ...] = (
    ("carrier", "SCAC"),
    ("currency", "CURRENCY"),
    ("issue_category", "ISSUE CATEGORY"),
    ("issue_owner", "ISSUE OWNER"),
    ("invoice_count", "Invoice Cnt"),
    ("invoice_amount", "Invoice Amt"),
)
SUMMARY_KEYS = ("carrier", "currency", "issue_category", "issue_owner")
