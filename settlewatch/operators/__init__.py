"""Reusable DataFrame -> DataFrame operators of the reconciliation."""

from .joins import accounting_lookup, attach_errors, correlate_feeds, restrict_to_scope
from .latest import conflicting_results, latest_per_key, max_id_per_group, suppress_rejects
from .reporting import (
    order_detail,
    order_summary,
    project_detail,
    summarize_issues,
    with_empty_placeholder,
    with_position,
)
from .updates import (
    accounting_fields,
    applicable_overrides,
    apply_overrides,
    drop_in_grace,
    enrich_accounting,
    latest_override,
    reassign_owner,
)
from .validation import (
    conform_ledger,
    feed_group_violations,
    invoice_key_violations,
    ledger_violations,
)

__all__ = [
    "accounting_fields",
    "accounting_lookup",
    "applicable_overrides",
    "apply_overrides",
    "attach_errors",
    "conflicting_results",
    "conform_ledger",
    "correlate_feeds",
    "drop_in_grace",
    "enrich_accounting",
    "feed_group_violations",
    "invoice_key_violations",
    "latest_override",
    "latest_per_key",
    "ledger_violations",
    "max_id_per_group",
    "order_detail",
    "order_summary",
    "project_detail",
    "reassign_owner",
    "restrict_to_scope",
    "summarize_issues",
    "suppress_rejects",
    "with_empty_placeholder",
    "with_position",
]
