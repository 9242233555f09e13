"""Jobs against their reference SQL, on tables of several sizes."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from settlewatch import jobs
from settlewatch.reference_sql import reference_sql
from sqlcheck import assert_same, duck_connection

ALL_JOBS = sorted(reference_sql())
FAILING = ["issue_ledger", "summary_report", "customer_report", "aged_issues", "issues_for_owner", "unrouted_issues"]


@pytest.fixture(scope="module")
def small(data_root):
    path = f"{data_root}/sf0.001"
    return path, duck_connection(path)


@pytest.fixture(scope="module")
def medium(data_root):
    path = f"{data_root}/sf0.01"
    return path, duck_connection(path)


@pytest.mark.parametrize("name", ALL_JOBS)
def test_job_matches_reference_sql(spark, small, name):
    path, con = small
    assert_same(spark, con, name, path)


@pytest.mark.parametrize("name", ALL_JOBS)
def test_job_matches_reference_sql_medium(spark, medium, name):
    path, con = medium
    assert_same(spark, con, name, path)


@pytest.fixture(scope="module")
def odd(data_root):
    """Tables with nulls, repeated rows and repeated keys, next to the scale folders."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path, duck_connection(path)


@pytest.mark.parametrize("name", ALL_JOBS)
def test_job_on_odd_rows(spark, odd, name):
    path, con = odd
    assert_same(spark, con, name, path)


@pytest.mark.parametrize("name", FAILING)
def test_ledger_jobs_fail_on_odd_rows(spark, odd, name):
    path, _ = odd
    with pytest.raises(PySparkException, match="ledger carrier null"):
        getattr(jobs, name)(spark, path).collect()
