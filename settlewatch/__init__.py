"""settlewatch: reconcile forwarded invoices with their payment messages on Spark.

Finds open, past-due invoices that were forwarded for payment but never closed, works out where
each one is stuck (no answer, rejected, accepted but unpaid, payment with errors, payment not
loaded) and who has to act, applies reviewers' overrides, adds accounting fields and publishes a
summary and per-owner detail reports. Everything is DataFrame code of built-in expressions.
"""

from .config import DEFAULT_CONFIG, DEFAULT_REPORT_DATE, Config

__all__ = ["Config", "DEFAULT_CONFIG", "DEFAULT_REPORT_DATE"]
