"""Compare a Spark job's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb

from settlewatch import jobs
from settlewatch.reference_sql import reference_sql
from settlewatch.schemas import SOURCE_NAMES
from settlewatch.sources import table_path


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')"
        )
    return con


def _norm(value):
    return round(value, 6) if isinstance(value, float) else value


def spark_rows(spark, name: str, source_dir: str):
    df = getattr(jobs, name)(spark, source_dir)
    return df.columns, collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, name: str, as_of: dt.date | None = None):
    sql = reference_sql(as_of) if as_of else reference_sql()
    res = con.execute(sql[name])
    cols = [d[0] for d in res.description]
    return cols, collections.Counter(tuple(_norm(v) for v in r) for r in res.fetchall())


def assert_same(spark, con, name: str, source_dir: str) -> None:
    s_cols, s_rows = spark_rows(spark, name, source_dir)
    d_cols, d_rows = sql_rows(con, name)
    assert s_cols == d_cols, (s_cols, d_cols)
    only_spark = list((s_rows - d_rows).items())[:3]
    only_sql = list((d_rows - s_rows).items())[:3]
    assert s_rows == d_rows, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
