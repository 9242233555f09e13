"""Composed jobs: the scope, the issue ledger, the reports, carrier response times and the audits."""
