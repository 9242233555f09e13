"""The scope of a run and the effective message of each feed.

Scope: open invoices due before the as-of date, with their latest payment request. Then the
surviving 824A results and the latest 824B per check, both cut to the scope.

Partitioning: every step is keyed on ``invoice_id``. The latest-message picks are rank filters
(map-side partial top-1, so the hot resend-loop invoice never lands whole on one reducer), and
the scope cut happens after that reduction, on far fewer rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.canonical import canonical_spellings, canonicalize
from ..functions.scalars import midnight_literal
from ..operators.joins import attach_errors, restrict_to_scope
from ..operators.latest import latest_per_key, suppress_rejects
from ..sources.scan import Sources

REQUEST_COLUMNS = (
    "invoice_id",
    "file_name",
    "file_created_at",
    "isa",
    "transaction_key",
    "request_currency",
)
INVOICE_COLUMNS = ("carrier", "due_at", "invoice_key", "amount", "currency")
POST_COLUMNS = ("invoice_id", "file_name", "file_created_at", "isa", "result_type", "error_message")
CLOSE_COLUMNS = (
    "invoice_id",
    "amount",
    "file_name",
    "file_created_at",
    "isa",
    "check_number",
    "paid_amount",
    "paid_currency",
    "error_message",
)


def open_past_due(invoices: DataFrame, as_of: _dt.date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Invoices whose canonical status is Open and that were due before the as-of midnight.

    The due-time test and the non-null status reach the Parquet scan as pushed filters; the
    canonical status test runs right after the scan. Stored columns are returned unchanged.
    """
    status = canonicalize("status", canonical_spellings(config)["invoices.status"])
    return invoices.where(
        (F.col("due_at") < midnight_literal(as_of))
        & F.col("status").isNotNull()
        & (status == F.lit(config.open_status))
    )


def join_invoices(latest_requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each latest request paired with its invoice (inner join, repeats kept)."""
    inv = invoices.select("invoice_id", *INVOICE_COLUMNS)
    return latest_requests.select(*REQUEST_COLUMNS).join(inv, on="invoice_id", how="inner").select(
        *REQUEST_COLUMNS, *INVOICE_COLUMNS
    )


def forwarded_past_due(
    sources: Sources, as_of: _dt.date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The scope: open, past-due invoices with their latest payment request.

    The latest request is chosen before any age test, so a recent resend hides an older one.
    One row per distinct request-and-invoice combination: copies of one request id collapse
    when identical and stay apart when they differ. The distinct reuses the join's
    partitioning on ``invoice_id``.
    """
    requests = sources.payment_requests.where(F.col("invoice_id").isNotNull())
    latest = latest_per_key(requests, ["invoice_id"])
    invoices = open_past_due(sources.invoices, as_of, config)
    return join_invoices(latest, invoices).distinct()


def effective_post_confirmations(
    sources: Sources, scope: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Surviving 824A rows of the scope: latest per result type, rejects overruled.

    Latest per invoice and canonical result type first (map-side reduced), then the scope cut,
    then any other type, even null or older, beats a reject of the same invoice. ``scope`` only
    needs an ``invoice_id`` column; every invoice's rows are kept or dropped together.
    """
    posts = sources.post_confirmations.where(F.col("invoice_id").isNotNull())
    latest = latest_per_key(posts, ["invoice_id", "result_type"])
    scoped = restrict_to_scope(latest, scope)
    return suppress_rejects(scoped, config=config).select(*POST_COLUMNS).distinct()


def effective_close_confirmations(sources: Sources, invoice_amounts: DataFrame) -> DataFrame:
    """Latest 824B row per in-scope invoice and check, with every error on its file.

    ``invoice_amounts`` holds one row per in-scope invoice with its amount, which the 824B rows
    carry. Paid and invoiced amounts are deliberately not compared.
    """
    closes = sources.close_confirmations.where(F.col("invoice_id").isNotNull())
    latest = latest_per_key(closes, ["invoice_id", "check_number"])
    amounts = invoice_amounts.select("invoice_id", "amount")
    scoped = latest.join(amounts, on="invoice_id", how="inner")
    errors = sources.payment_errors.where(
        F.col("invoice_id").isNotNull() & F.col("file_name").isNotNull()
    )
    return attach_errors(scoped, errors).select(*CLOSE_COLUMNS).distinct()
