"""Run settings: the coded values and thresholds the reconciliation rules depend on.

Everything the report logic would otherwise hard-code lives in one frozen ``Config`` so a
deployment can relabel owners or change thresholds without touching the operators.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Issue categories, in the order the classification rules try them.
NO_MESSAGES = "No 824A OR 824B Received"
POST_REJECTED = "824A Received - Reject"
POST_ACCEPTED_NO_CLOSE = "824A Accept 824B Not Received"
CLOSE_VALIDATION_ERROR = "824B Validation Error"
CLOSE_NOT_LOADED = "824B Not Loaded"
ISSUE_CATEGORIES = (
    NO_MESSAGES,
    POST_REJECTED,
    POST_ACCEPTED_NO_CLOSE,
    CLOSE_VALIDATION_ERROR,
    CLOSE_NOT_LOADED,
)

# Payment lifecycle states, one per category above, same order.
PAYMENT_STATES = (
    "Forwarded",
    "PostConfirmed-Reject",
    "PostConfirmed-Accept",
    "Payment Confirmed-824B Validation Error",
    "Payment Confirmed-824B Not Loaded",
)

# Canonical spellings of the coded source columns.
OPEN_STATUS = "Open"
ACCEPT = "Accept"
REJECT = "Reject"
PAYMENT_ENV = "Payment"
PROVIDER = "Provider"
CUSTOMER = "Customer"

# Report date the packaged jobs run for when the caller names none.
DEFAULT_REPORT_DATE = _dt.date(2026, 7, 1)


@dataclass(frozen=True)
class Config:
    """Labels, thresholds and switches of one reconciliation run."""

    open_status: str = OPEN_STATUS
    accept: str = ACCEPT
    reject: str = REJECT
    payment_env: str = PAYMENT_ENV
    provider: str = PROVIDER
    customer: str = CUSTOMER
    categories: tuple[str, ...] = ISSUE_CATEGORIES
    states: tuple[str, ...] = PAYMENT_STATES
    # 824B errors that the provider, not the customer, has to resolve (prefix match, any case).
    provider_error_prefixes: tuple[str, ...] = ("Invoice has multiple states", "mismatch")
    # The forwarded invoice id is this slice (1-based start, length) of the full id.
    forwarded_id_start: int = 8
    forwarded_id_length: int = 16
    # Rows under this many days past due are still in grace for the listed categories.
    grace_days: int = 2
    grace_categories: tuple[str, ...] = (
        POST_ACCEPTED_NO_CLOSE,
        CLOSE_VALIDATION_ERROR,
        CLOSE_NOT_LOADED,
    )
    # Reports keep rows forwarded strictly more than this many days ago.
    report_age_days: int = 5
    # Marker in a payer booking tag that flags an accepted booking key.
    booking_marker: str = "Accept|"
    placeholder_carrier: str = "No Records"
    # When True, the 824B file text names the 824B's own interchange number
    # instead of the 824A's.
    close_info_own_isa: bool = False

    @property
    def reassigned_category(self) -> str:
        """Accepted but unpaid invoices are handed to the provider for review."""
        return self.categories[2]


DEFAULT_CONFIG = Config()
