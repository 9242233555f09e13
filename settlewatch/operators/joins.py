"""Joins of the reconciliation: scope cuts, error attachment, feed correlation, accounting chain.

All joins are equi-joins on named columns; NULL keys never match. No side is forced to
broadcast: every input grows with the number of invoices, so adaptive execution decides at run
time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from .latest import first_per_group


def restrict_to_scope(feed: DataFrame, scope: DataFrame, key: str = "invoice_id", spread: int = 1) -> DataFrame:
    """Feed rows whose key appears in ``scope``, each once however many scope rows match.

    In a raw feed one invoice can hold a large share of the rows. With ``spread`` they are dealt
    over that many parts by a hash of their feed id, and the scope's distinct keys are repeated for
    each part.
    """
    if spread == 1:
        return feed.join(scope.select(key), on=key, how="left_semi").select(*feed.columns)
    part = F.pmod(F.xxhash64("feed_id"), F.lit(spread)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    keys = scope.select(key).distinct().withColumn("_part", parts)
    return feed.withColumn("_part", part).join(keys, on=[key, "_part"], how="left_semi").select(*feed.columns)


def attach_errors(closes: DataFrame, errors: DataFrame) -> DataFrame:
    """Each 824B row with every error recorded for its invoice and file, or one null error.

    Matching is exact and case-sensitive; repeated rows on either side multiply.
    """
    e = errors.select("invoice_id", "file_name", F.col("error_message"))
    return closes.join(e, on=["invoice_id", "file_name"], how="left")


def correlate_feeds(scope: DataFrame, posts: DataFrame, closes: DataFrame) -> DataFrame:
    """Pair each scope row with every surviving 824A and latest 824B row of its invoice.

    A side without rows contributes nulls, so a scope row yields max(1, #824A) x max(1, #824B)
    rows. Columns are prefixed by message: ``forwarded_*`` for the request, ``post_*`` for the
    824A and ``close_*`` for the 824B.
    """
    r = scope.select(
        "invoice_id",
        F.col("file_name").alias("forwarded_file"),
        F.col("file_created_at").alias("forwarded_at"),
        F.col("isa").alias("forwarded_isa"),
        "transaction_key",
        "request_currency",
        "carrier",
        "due_at",
        "invoice_key",
        "amount",
        "currency",
    )
    a = posts.select(
        "invoice_id",
        F.col("file_name").alias("post_file"),
        F.col("file_created_at").alias("post_at"),
        F.col("isa").alias("post_isa"),
        "result_type",
        F.col("error_message").alias("post_error"),
    )
    b = closes.select(
        "invoice_id",
        F.col("file_name").alias("close_file"),
        F.col("file_created_at").alias("close_at"),
        F.col("isa").alias("close_isa"),
        "check_number",
        "paid_amount",
        "paid_currency",
        F.col("error_message").alias("close_error"),
    )
    return r.join(a, on="invoice_id", how="left").join(b, on="invoice_id", how="left")


def accounting_lookup(
    invoice_ext: DataFrame,
    invoice_master: DataFrame,
    payer_details: DataFrame,
    freight_bills: DataFrame,
    cost_allocations: DataFrame,
    invoice_ids: DataFrame | None = None,
    config: Config = DEFAULT_CONFIG,
    first_per_bill: bool = False,
) -> DataFrame:
    """Every complete chain from an invoice to its payment copy, freight bill and allocation.

    invoice -> node -> master's Payment copy -> copy invoice -> payer bill -> freight bill ->
    cost allocation, every link required; several matches multiply rows. When
    ``invoice_ids`` is given the chain starts only from those invoices, so the lookup shrinks
    to the invoices a run needs before any other table is joined.

    With ``first_per_bill`` a bill keeps only its first allocation and first bill row, and a
    copy invoice its first booking tag per bill, in the chain order (ascending, nulls last).
    Those values depend on the bill alone, so each invoice's first chain is unchanged, while a
    bill with many allocations or shared by many invoices no longer multiplies rows. The picks
    are top-1 filters that Spark reduces in every map task before the shuffle.
    """
    start = invoice_ext.select("invoice_id", F.col("node_id").alias("_master_node"))
    if invoice_ids is not None:
        start = start.join(invoice_ids.select("invoice_id"), on="invoice_id", how="left_semi")
    copies = invoice_master.where(F.col("env_type") == F.lit(config.payment_env)).select(
        F.col("master_node_id").alias("_master_node"), F.col("node_id").alias("_copy_node")
    )
    copy_ids = invoice_ext.select(
        F.col("node_id").alias("_copy_node"), F.col("invoice_id").alias("_copy_invoice")
    )
    payer = payer_details.select(
        F.col("invoice_id").alias("_copy_invoice"), "bill_id", "booking_tag"
    )
    bills = freight_bills.select("bill_id", "business_unit", "account_number", "vendor_number")
    allocs = cost_allocations.select("bill_id", "company_code")
    if first_per_bill:
        payer = first_per_group(payer, ("_copy_invoice", "bill_id"), ("booking_tag",))
        bills = first_per_group(bills, ("bill_id",), ("business_unit", "account_number", "vendor_number"))
        allocs = first_per_group(allocs, ("bill_id",), ("company_code",))
    return (
        start.join(copies, on="_master_node")
        .join(copy_ids, on="_copy_node")
        .join(payer, on="_copy_invoice")
        .join(bills, on="bill_id")
        .join(allocs, on="bill_id")
        .select(
            "invoice_id",
            "bill_id",
            "booking_tag",
            "business_unit",
            "account_number",
            "vendor_number",
            "company_code",
        )
    )
