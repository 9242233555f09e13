"""Publishing: full replacement, headers kept, nothing written when validation fails."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from conftest import AS_OF, invoice, make_sources, request
from settlewatch.plans.reports import ReportTargets, publish_closed_loop_reports, summary_report
from settlewatch.plans.ledger import issue_ledger
from settlewatch.schemas import DETAIL_HEADERS, SUMMARY_HEADERS
from settlewatch.sources import publish_report, read_sources


def test_publish_twice_leaves_one_copy(spark, data_root, tmp_path):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    targets = ReportTargets.under(str(tmp_path / "reports"))
    first = {r.report: r.row_count for r in publish_closed_loop_reports(spark, sources, AS_OF, targets).collect()}
    second = {r.report: r.row_count for r in publish_closed_loop_reports(spark, sources, AS_OF, targets).collect()}
    assert first == second
    stored = spark.read.parquet(targets.customer_detail)
    assert stored.columns == [h for _, h in DETAIL_HEADERS]
    assert stored.count() == first["customer_detail"]
    assert spark.read.parquet(targets.summary).columns == [h for _, h in SUMMARY_HEADERS]


def test_publish_report_reads_back_same_rows(spark, data_root, tmp_path):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    summary = summary_report(issue_ledger(sources, AS_OF))
    target = str(tmp_path / "summary")
    back = publish_report(summary, target, SUMMARY_HEADERS)
    back = publish_report(summary, target, SUMMARY_HEADERS)
    assert back.columns == summary.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, summary.collect()))


def test_failed_validation_writes_nothing(spark, tmp_path):
    sources = make_sources(spark, invoices=[invoice(carrier=None)], payment_requests=[request()])
    targets = ReportTargets.under(str(tmp_path / "reports"))
    with pytest.raises(PySparkException):
        publish_closed_loop_reports(spark, sources, AS_OF, targets)
    assert not os.path.exists(tmp_path / "reports")
