"""Column expressions: canonical spellings, scalar helpers and classification rules."""

from .canonical import canonical_spellings, canonicalize
from .rules import issue_category, issue_owner, payment_state, post_action
from .scalars import (
    age_in_days,
    blank_if_null,
    booking_key,
    date_literal,
    file_info,
    format_report_date,
    matches_prefix,
    midnight_literal,
    received_flag,
    short_invoice_id,
    truncate_to_date,
)

__all__ = [
    "age_in_days",
    "blank_if_null",
    "booking_key",
    "canonical_spellings",
    "canonicalize",
    "date_literal",
    "file_info",
    "format_report_date",
    "issue_category",
    "issue_owner",
    "matches_prefix",
    "midnight_literal",
    "payment_state",
    "post_action",
    "received_flag",
    "short_invoice_id",
    "truncate_to_date",
]
