"""Incremental maintenance: latest-message state and the issue ledger kept current by streams."""
