"""Jobs over catalog tables give the rows that they give over files."""

from __future__ import annotations

import pytest

from settlewatch import jobs
from settlewatch.schemas import STORED_SCHEMAS
from settlewatch.sources import SourceSchemaError


def test_loaded_schema_stands_for_the_folder(spark, data_root):
    folder, schema = f"{data_root}/sf0.001", "loaded_payments"
    jobs.load_source_catalog(spark, folder, schema)
    loaded = {r.table_name: r.row_count for r in jobs.load_source_catalog(spark, folder, schema).collect()}
    assert loaded == {n: jobs.scan_source(spark, folder, n).count() for n in STORED_SCHEMAS}
    assert jobs.summary_report(spark, schema).collect() == jobs.summary_report(spark, folder).collect()


def test_a_load_replaces_tables_of_other_columns(spark, data_root):
    folder, schema = f"{data_root}/sf0.001", "older_payments"
    spark.sql(f"CREATE DATABASE {schema}")
    spark.sql(f"CREATE TABLE {schema}.invoices USING parquet AS SELECT 'kept' AS invoice_id")
    loaded = {r.table_name: r.row_count for r in jobs.load_source_catalog(spark, folder, schema).collect()}
    assert loaded["invoices"] == jobs.scan_source(spark, folder, "invoices").count()
    old = [t.name for t in spark.catalog.listTables(schema) if t.name.startswith("invoices_before_")]
    assert [r.invoice_id for name in old for r in spark.table(f"{schema}.{name}").collect()] == ["kept"]


def test_unreadable_source_leaves_the_tables(spark, data_root, scratch_dir):
    folder, schema = f"{data_root}/sf0.001", "kept_payments"
    before = jobs.load_source_catalog(spark, folder, schema).collect()
    for name in STORED_SCHEMAS:
        table = jobs.scan_source(spark, folder, name).limit(1)
        table = table.drop("changed_at") if name == "invoice_status_changes" else table
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    with pytest.raises(SourceSchemaError):
        jobs.load_source_catalog(spark, scratch_dir, schema)
    assert [(n, spark.table(f"{schema}.{n}").count()) for n, _ in before] == [tuple(r) for r in before]


def test_reports_run_for_today(spark, data_root):
    assert jobs.stuck_invoice_summary(spark, f"{data_root}/sf0.001", as_of=None).columns[0] == "carrier"
