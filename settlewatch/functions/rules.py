"""Classification rules: where an invoice is stuck, its lifecycle state, who must act.

Each rule is a searched CASE in which the first matching condition wins. A message counts as
received when its file name is present, not merely when a row exists. Result types are
expected in canonical spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from .scalars import matches_prefix


def _conditions(
    post_file: Column, result_type: Column, close_file: Column, close_error: Column, config: Config
) -> list[Column]:
    no_close = close_file.isNull()
    return [
        post_file.isNull() & no_close,
        (result_type == F.lit(config.reject)) & no_close,
        (result_type == F.lit(config.accept)) & no_close,
        close_file.isNotNull() & close_error.isNotNull(),
        close_file.isNotNull() & close_error.isNull(),
    ]


def _first_match(conditions: list[Column], values: tuple[str, ...]) -> Column:
    expr = F.when(conditions[0], F.lit(values[0]))
    for cond, value in zip(conditions[1:], values[1:]):
        expr = expr.when(cond, F.lit(value))
    return expr


def issue_category(
    post_file: Column,
    result_type: Column,
    close_file: Column,
    close_error: Column,
    config: Config = DEFAULT_CONFIG,
) -> Column:
    """One of the five issue categories, or null when no rule applies."""
    conds = _conditions(post_file, result_type, close_file, close_error, config)
    return _first_match(conds, config.categories)


def payment_state(
    post_file: Column,
    result_type: Column,
    close_file: Column,
    close_error: Column,
    config: Config = DEFAULT_CONFIG,
) -> Column:
    """Lifecycle label on the same conditions as ``issue_category``; null when none applies."""
    conds = _conditions(post_file, result_type, close_file, close_error, config)
    return _first_match(conds, config.states)


def issue_owner(close_file: Column, close_error: Column, config: Config = DEFAULT_CONFIG) -> Column:
    """Provider when the 824B is present and carries no error or a provider-side error.

    Otherwise the customer; never null.
    """
    provider_side = close_error.isNull() | F.coalesce(
        matches_prefix(close_error, config.provider_error_prefixes), F.lit(False)
    )
    return F.when(close_file.isNotNull() & provider_side, F.lit(config.provider)).otherwise(
        F.lit(config.customer)
    )


def post_action(
    result_type: Column, post_error: Column, close_file: Column, config: Config = DEFAULT_CONFIG
) -> Column:
    """The effective 824A result.

    A reject without an 824B shows ``Reject - <reason>`` (null without a reason); a reject
    followed by a payment confirmation shows as an accept; anything else is the result type.
    """
    is_reject = result_type == F.lit(config.reject)
    return (
        F.when(is_reject & close_file.isNull(), F.concat(result_type, F.lit(" - "), post_error))
        .when(is_reject & close_file.isNotNull(), F.lit(config.accept))
        .otherwise(result_type)
    )
