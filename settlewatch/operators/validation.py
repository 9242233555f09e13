"""Checks of the ledger's declared limits and of the sources' key contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import LEDGER_COLUMNS


def _violations() -> list[tuple[str, str, Column]]:
    """(column, problem, condition) for every declared limit of the ledger."""
    out = []
    for name, _dtype, limit, required in LEDGER_COLUMNS:
        if required:
            out.append((name, "null", F.col(name).isNull()))
        if limit is not None:
            out.append((name, "too long", F.length(F.col(name)) > F.lit(limit)))
    return out


def _guard_sql(keep: str = "true") -> str:
    """One CASE expression raising on the first violated limit, ``keep`` for a valid row.

    Built as a single SQL expression so a plan over many columns costs one call to construct.
    """
    row_id = "coalesce(invoice_id, '<null>')"
    branches = []
    for name, _dtype, limit, required in LEDGER_COLUMNS:
        if required:
            branches.append((f"`{name}` IS NULL", f"ledger {name} null"))
        if limit is not None:
            branches.append((f"char_length(`{name}`) > {limit}", f"ledger {name} too long"))
    whens = " ".join(
        f"WHEN {cond} THEN raise_error(concat('{msg}: invoice ', {row_id}))" for cond, msg in branches
    )
    return f"CASE {whens} ELSE {keep} END"


def conform_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger in exactly its declared types, failing the job on the first violation.

    The check is a filter, so column pruning can't remove it. A filter put on the result may still
    run before it and hide a bad row; use ``where_valid`` for filters that must not.
    """
    have = dict(ledger.dtypes)
    typed = ledger.select(
        *[n if have.get(n) == t.simpleString() else F.col(n).cast(t).alias(n) for n, t, _, _ in LEDGER_COLUMNS]
    )
    return typed.where(F.expr(_guard_sql()))


def where_valid(ledger: DataFrame, keep: str) -> DataFrame:
    """Ledger rows that satisfy the SQL condition ``keep``, failing if any row breaks a limit.

    Check and condition are one expression, so the optimizer can't drop a bad row by the condition
    before it was checked.
    """
    return ledger.where(F.expr(_guard_sql(keep)))


def ledger_violations(ledger: DataFrame) -> DataFrame:
    """One row per distinct invoice, column and problem that would fail ``conform_ledger``.

    ``problem`` is 'null' for a required column that is null and 'too long' for a string over
    its limit. Empty exactly when the ledger passes.
    """
    found = F.array(
        *[
            F.when(cond, F.struct(F.lit(name).alias("column_name"), F.lit(problem).alias("problem")))
            for name, problem, cond in _violations()
        ]
    )
    return (
        ledger.select("invoice_id", F.explode(F.filter(found, lambda v: v.isNotNull())).alias("v"))
        .select("invoice_id", "v.column_name", "v.problem")
        .distinct()
    )


def feed_group_violations(feed: DataFrame, source: str, group_cols: tuple[str, ...]) -> DataFrame:
    """Feed ids whose rows fall in more than one group; null group values compare equal.

    One aggregation by id: the smallest and largest group of an id differ exactly when the id
    spans several groups. Both are combined map-side, so no group is collected anywhere.
    """
    g = F.struct(*[F.col(c) for c in group_cols])
    return (
        feed.groupBy("feed_id")
        .agg(F.min(g).alias("_lo"), F.max(g).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(
            F.lit(source).alias("source"),
            F.col("feed_id").cast("string").alias("key_value"),
            F.lit("feed id in several groups").alias("problem"),
        )
    )


def invoice_key_violations(invoices: DataFrame, source: str = "invoices") -> DataFrame:
    """Invoice ids that repeat, and one row if any invoice id is missing."""
    counts = invoices.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("invoice_id").isNull() | (F.col("_n") > 1)).select(
        F.lit(source).alias("source"),
        F.col("invoice_id").alias("key_value"),
        F.when(F.col("invoice_id").isNull(), F.lit("missing invoice id"))
        .otherwise(F.lit("repeated invoice id"))
        .alias("problem"),
    )
