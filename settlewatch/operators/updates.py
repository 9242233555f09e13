"""Row changes of the issue ledger, written as transformations instead of in-place updates.

Each change keeps the row count (except the grace-period delete) and uses an explicit match
marker, so a matched NULL value overwrites while an unmatched row keeps its own value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.scalars import blank_if_null, booking_key


def reassign_owner(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Accepted but unpaid invoices go to the provider for internal review."""
    return ledger.withColumn(
        "issue_owner",
        F.when(
            F.col("issue_category") == F.lit(config.reassigned_category), F.lit(config.provider)
        ).otherwise(F.col("issue_owner")),
    )


def applicable_overrides(overrides: DataFrame, ledger: DataFrame) -> DataFrame:
    """Overrides whose invoice and category both match some current ledger row.

    Each override row once, repeats kept; a null invoice or category never matches. The
    ledger's categories are gathered per invoice (at most one entry per issue category, so the
    set is bounded by the rule table), which keeps the match keyed on the invoice alone: it reuses
    the ledger's partitioning instead of shuffling ledger keys by invoice and category.
    """
    categories = ledger.groupBy("invoice_id").agg(
        F.collect_set("issue_category").alias("_categories")
    )
    return (
        overrides.join(categories, on="invoice_id", how="inner")
        .where(F.array_contains("_categories", F.col("issue_category")))
        .select(*overrides.columns)
    )


def override_order() -> tuple:
    """Newest review first (null times last), then a fixed tie order, nulls last."""
    return (
        F.col("reviewed_at").desc_nulls_last(),
        F.col("issue_category").asc_nulls_last(),
        F.col("owner_override").asc_nulls_last(),
        F.col("reviewed_by").asc_nulls_last(),
        F.col("review_remarks").asc_nulls_last(),
    )


def latest_override(applicable: DataFrame) -> DataFrame:
    """One override per invoice: the newest review, null times last, then a fixed tie order.

    Ranking is per invoice alone, so only one category of an invoice receives an override.
    """
    w = Window.partitionBy("invoice_id").orderBy(*override_order())
    return (
        applicable.withColumn("_override_rank", F.row_number().over(w))
        .where("_override_rank = 1")
        .drop("_override_rank")
    )


def apply_overrides(ledger: DataFrame, latest: DataFrame, marker: str | None = None) -> DataFrame:
    """Replace owner and review fields of rows matching their invoice's latest override.

    ``latest`` has at most one row per invoice, so the join is on the invoice alone (keeping
    the ledger's partitioning by invoice) and the category match becomes the marker. With
    ``marker`` set, a boolean column of that name tells which rows were overridden.
    """
    o = latest.select(
        "invoice_id",
        F.col("issue_category").alias("_o_category"),
        F.col("owner_override").alias("_o_owner"),
        F.col("review_remarks").alias("_o_remarks"),
        F.col("reviewed_by").alias("_o_by"),
        F.col("reviewed_at").alias("_o_at"),
    )
    return _with_override(ledger.join(o, on="invoice_id", how="left"), ledger.columns, marker)


def _with_override(joined: DataFrame, columns: list[str], marker: str | None = None) -> DataFrame:
    """Ledger rows with the override in their ``_o_`` columns, where its category is the row's own."""
    hit = F.coalesce(F.col("_o_category") == F.col("issue_category"), F.lit(False))
    joined = joined.withColumn("_o_hit", hit)
    changed = {
        "issue_owner": F.when(F.col("_o_hit"), F.col("_o_owner")).otherwise(F.col("issue_owner")),
        "review_remarks": F.when(F.col("_o_hit"), F.col("_o_remarks")).otherwise(
            F.col("review_remarks")
        ),
        "reviewed_by": F.when(F.col("_o_hit"), F.col("_o_by")).otherwise(F.col("reviewed_by")),
        "reviewed_at": F.when(F.col("_o_hit"), F.col("_o_at")).otherwise(F.col("reviewed_at")),
    }
    extra = [F.col("_o_hit").alias(marker)] if marker else []
    return joined.select(*[changed[c].alias(c) if c in changed else c for c in columns], *extra)


def override_choices(overrides: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per invoice the latest override of each issue category, numbered by recency: ``_choices``.

    The list holds at most one entry for each category that a ledger row can have.
    """
    known = overrides.where(F.col("invoice_id").isNotNull() & F.col("issue_category").isin(*config.categories))
    for keys in (("invoice_id", "issue_category"), ("invoice_id",)):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*override_order()))
        known = known.withColumn("_place", place)
        if len(keys) > 1:
            known = known.where("_place = 1")
    choice = F.struct("_place", "issue_category", "owner_override", "review_remarks", "reviewed_by", "reviewed_at")
    return known.groupBy("invoice_id").agg(F.collect_list(choice).alias("_choices"))


def override_ledger(
    ledger: DataFrame, overrides: DataFrame, config: Config = DEFAULT_CONFIG, marker: str | None = None
) -> DataFrame:
    """``apply_overrides`` with each invoice's latest applicable override, in one pass over ``ledger``.

    The categories that an invoice's rows have are gathered beside the rows themselves, so the ledger is
    not computed a second time to find them.
    """
    present = F.collect_set("issue_category").over(Window.partitionBy("invoice_id"))
    joined = ledger.join(override_choices(overrides, config), on="invoice_id", how="left").withColumn("_present", present)
    latest = F.array_min(F.filter("_choices", lambda c: F.array_contains("_present", c["issue_category"])))
    fields = {
        "_o_category": "issue_category",
        "_o_owner": "owner_override",
        "_o_remarks": "review_remarks",
        "_o_by": "reviewed_by",
        "_o_at": "reviewed_at",
    }
    joined = joined.withColumn("_latest", latest)
    joined = joined.withColumns({name: F.col("_latest").getField(field) for name, field in fields.items()})
    return _with_override(joined, ledger.columns, marker)


def in_grace(days_col: str = "days_past_due", config: Config = DEFAULT_CONFIG):
    """True for rows still inside the grace period; null when days or category are unknown."""
    return (F.col(days_col) < F.lit(config.grace_days)) & F.col("issue_category").isin(
        *config.grace_categories
    )


def drop_in_grace(ledger: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Delete rows inside the grace period. Rows whose test is unknown (null) are kept."""
    return ledger.where(~F.coalesce(in_grace(config=config), F.lit(False)))


CHAIN_ORDER = (
    "bill_id",
    "company_code",
    "booking_tag",
    "business_unit",
    "account_number",
    "vendor_number",
)

ACCOUNTING_FIELDS = ("booking_key", "business_unit", "company_code", "account_number", "vendor_number")


def accounting_fields(chains: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """One accounting row per invoice from its chains: the first chain in a fixed order.

    The booking key comes from an accepted booking tag, the business unit stays as stored, and
    the other three fields read '' for null. Several chains never add rows.
    """
    w = Window.partitionBy("invoice_id").orderBy(*[F.col(c).asc_nulls_last() for c in CHAIN_ORDER])
    first = chains.withColumn("_chain_rank", F.row_number().over(w)).where("_chain_rank = 1")
    return first.select(
        "invoice_id",
        booking_key("booking_tag", config).alias("booking_key"),
        F.col("business_unit"),
        blank_if_null("company_code").alias("company_code"),
        blank_if_null("account_number").alias("account_number"),
        blank_if_null("vendor_number").alias("vendor_number"),
    )


def enrich_accounting(ledger: DataFrame, fields: DataFrame) -> DataFrame:
    """Fill the five accounting fields of each ledger row from its invoice's accounting row.

    An invoice without a complete chain gets '' in all five.
    """
    f = fields.select(
        "invoice_id",
        F.lit(True).alias("_a_hit"),
        *[F.col(c).alias(f"_a_{c}") for c in ACCOUNTING_FIELDS],
    )
    joined = ledger.join(f, on="invoice_id", how="left")
    hit = F.coalesce(F.col("_a_hit"), F.lit(False))
    changed = {c: F.when(hit, F.col(f"_a_{c}")).otherwise(F.col(c)) for c in ACCOUNTING_FIELDS}
    return joined.select(*[changed[c].alias(c) if c in changed else c for c in ledger.columns])
