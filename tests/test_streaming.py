"""Incremental jobs: feeds arriving in several files, restarts, and batch-order independence."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlewatch import jobs
from settlewatch.config import DEFAULT_REPORT_DATE
from settlewatch.operators.latest import latest_per_key
from settlewatch.plans.ledger import issue_ledger
from settlewatch.schemas import STORED_SCHEMAS
from settlewatch.sources import read_sources, scan_source
from settlewatch.streaming.issue_ledger import STREAMED_TABLES, run_issue_ledger
from settlewatch.streaming.latest import merge_latest_ids, run_latest_requests
from settlewatch.streaming.snapshots import BucketedTable


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    """The sf0.001 tables with each streamed table written as a folder of three files."""
    root = str(tmp_path_factory.mktemp("split"))
    for name in STORED_SCHEMAS:
        df = scan_source(spark, f"{data_root}/sf0.001", name)
        parts = 3 if name in STREAMED_TABLES else 1
        df.repartition(parts).write.parquet(f"{root}/{name}.parquet")
    return root


def test_stream_latest_requests_equals_batch(spark, split_tables, tmp_path):
    state = str(tmp_path / "state")
    got = run_latest_requests(spark, split_tables, state, max_files=1)
    expected = latest_per_key(scan_source(spark, split_tables, "payment_requests"), ["invoice_id"])
    assert bag(got) == bag(expected)
    again = run_latest_requests(spark, split_tables, state, max_files=1)
    assert bag(again) == bag(expected)


def test_upsert_latest_messages_equals_grouping(spark, split_tables, tmp_path):
    got = jobs.upsert_latest_messages(spark, split_tables, state_dir=str(tmp_path / "ids"))
    src = read_sources(spark, split_tables)
    rq = src.payment_requests.groupBy("invoice_id").max("feed_id").count()
    pc = src.post_confirmations.select("invoice_id", "result_type").distinct().count()
    cc = src.close_confirmations.select("invoice_id", "check_number").distinct().count()
    assert got.count() == rq + pc + cc


def test_merge_is_order_free_and_replay_safe(spark):
    schema = "feed string, invoice_id string, group_value string, feed_id bigint"
    a = spark.createDataFrame([("f", "i1", None, 3), ("f", "i2", "x", 1)], schema)
    b = spark.createDataFrame([("f", "i1", None, 2), ("f", "i2", "x", 5), ("f", None, None, 4)], schema)
    empty = spark.createDataFrame([], schema)
    ab = merge_latest_ids(merge_latest_ids(empty, a), b)
    ba = merge_latest_ids(merge_latest_ids(empty, b), a)
    replayed = merge_latest_ids(ab, b)
    assert bag(ab) == bag(ba) == bag(replayed)
    assert bag(ab) == collections.Counter({("f", "i1", None, 3): 1, ("f", "i2", "x", 5): 1, ("f", None, None, 4): 1})


def test_stream_issue_ledger_equals_rebuild(spark, split_tables, tmp_path):
    """One state folder serves a restart, another date and invoices closed meanwhile."""
    state, later = str(tmp_path / "ledger"), DEFAULT_REPORT_DATE + dt.timedelta(days=3)

    def rebuilt(as_of):
        return bag(issue_ledger(read_sources(spark, split_tables), as_of))

    got = run_issue_ledger(spark, split_tables, DEFAULT_REPORT_DATE, state, max_files=1)
    before = rebuilt(DEFAULT_REPORT_DATE)
    assert bag(got) == before
    assert bag(run_issue_ledger(spark, split_tables, later, state)) == rebuilt(later)
    invoices = scan_source(spark, split_tables, "invoices")
    closed = F.when(F.xxhash64("invoice_id") % 2 == 0, "Closed").otherwise(F.col("status"))
    rows = spark.createDataFrame(invoices.withColumn("status", closed).collect(), invoices.schema)
    rows.write.mode("overwrite").parquet(f"{split_tables}/invoices.parquet")
    after = bag(run_issue_ledger(spark, split_tables, DEFAULT_REPORT_DATE, state))
    assert after == rebuilt(DEFAULT_REPORT_DATE)
    assert 0 < after.total() < before.total()


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), StructType.fromDDL("k string, n bigint"), "k", buckets=8)
    highest = lambda rows: rows.groupBy("k").agg(F.max("n").alias("n"))
    table.merge(spark.range(100).selectExpr("CAST(id AS string) AS k", "id AS n"), 0, highest)
    for _ in range(2):
        table.merge(spark.createDataFrame([("7", 500), ("7", 3)], "k string, n bigint"), 1, highest)
    assert len(list((tmp_path / "buckets-8" / "epoch=000000000001").glob("bucket=*"))) == 1
    assert {r.k: r.n for r in table.current().collect()} == {str(i): 500 if i == 7 else i for i in range(100)}


def test_streams_read_a_loaded_schema(spark, split_tables, tmp_path):
    schema = "streamed_payments"
    jobs.load_source_catalog(spark, split_tables, schema)
    for job in (jobs.stream_latest_requests, jobs.upsert_latest_messages, jobs.stream_issue_ledger):
        rows = [bag(job(spark, place, state_dir=str(tmp_path / f"{job.__name__}-{i}"))) for i, place in enumerate((schema, split_tables))]
        assert rows[0] == rows[1]
