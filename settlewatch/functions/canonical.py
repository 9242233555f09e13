"""Canonical spelling of coded values.

Source systems write the same code as ``Open``, ``open`` or ``Open `` . Every job compares
coded columns through this mapping so that a value equal to a known spelling, once trailing
blanks are removed and case is ignored, counts as that spelling. Leading blanks are kept on
purpose: `` open`` is not ``Open``. Keys (ids, file names) are never mapped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config


def canonical_spellings(config: Config = DEFAULT_CONFIG) -> dict[str, tuple[str, ...]]:
    """Known spellings per coded column, keyed ``table.column``."""
    return {
        "invoices.status": (config.open_status,),
        "post_confirmations.result_type": (config.accept, config.reject),
        "invoice_master.env_type": (config.payment_env,),
        "review_overrides.issue_category": tuple(config.categories),
        "review_overrides.owner_override": (config.provider, config.customer),
    }


def canonicalize(col: Column | str, spellings: tuple[str, ...]) -> Column:
    """Map ``col`` to the known spelling it matches, or leave it unchanged.

    The mapping is idempotent: a canonical value maps to itself.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.rtrim(c))
    expr = None
    for value in spellings:
        cond = key == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return c if expr is None else expr.otherwise(c)
