"""Laws the ledger and reports obey, checked on the packaged tables."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from settlewatch.config import DEFAULT_REPORT_DATE
from settlewatch.operators.updates import apply_overrides, drop_in_grace
from settlewatch.plans.ledger import (
    correlated_feeds,
    effective_overrides,
    initial_ledger,
    issue_ledger,
    project_ledger,
)
from settlewatch.plans.reports import aged_issues, customer_report, provider_report, summary_report
from settlewatch.plans.audits import unrouted_issues
from settlewatch.sources import read_sources
from settlewatch.sources.scan import Sources


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return read_sources(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def ledger(sources):
    return issue_ledger(sources, DEFAULT_REPORT_DATE).checkpoint(eager=True)


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_summary_counts_add_up_to_aged_rows(ledger):
    total = summary_report(ledger).agg(F.sum("invoice_count")).head()[0]
    assert total == aged_issues(ledger).count()


def test_owner_reports_partition_aged_rows(ledger):
    real = F.col("invoice_id") != ""
    routed = sum(r.where(real).count() for r in (customer_report(ledger), provider_report(ledger)))
    assert routed + unrouted_issues(ledger).count() == aged_issues(ledger).count()


def test_updates_keep_row_count(sources):
    projected = project_ledger(correlated_feeds(sources, DEFAULT_REPORT_DATE), DEFAULT_REPORT_DATE)
    base = initial_ledger(sources, DEFAULT_REPORT_DATE)
    over = apply_overrides(base, effective_overrides(sources, base))
    n = projected.count()
    assert base.count() == n
    assert over.count() == n
    assert drop_in_grace(over).count() <= n


def test_repeated_and_reshuffled_inputs_change_nothing(sources, ledger):
    doubled = {
        name: getattr(sources, name) if name == "invoices" else getattr(sources, name).unionByName(getattr(sources, name)).repartition(5)
        for name in Sources.__dataclass_fields__
    }
    again = issue_ledger(Sources(**doubled), DEFAULT_REPORT_DATE)
    assert bag(again) == bag(ledger)


def test_overrides_only_touch_one_category_per_invoice(ledger):
    touched = ledger.where(F.col("reviewed_by") != "").groupBy("invoice_id").agg(
        F.countDistinct("issue_category").alias("n")
    )
    assert touched.where("n > 1").count() == 0

