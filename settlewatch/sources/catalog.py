"""Loading the source files into tables of a catalog schema, which every job can read instead."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import STORED_SCHEMAS
from ..session import state_root
from .scan import scan_source


def load_source_catalog(spark: SparkSession, source_dir: str, schema: str = "payments") -> DataFrame:
    """Load every source table into ``schema``, replacing an earlier load; returns rows per table.

    All sources are checked and written before the first table changes. Each load writes a folder of
    its own under the session's shared folder and points the tables at it, so jobs that still read
    the last load finish undisturbed. Earlier folders stay until their owner removes them.
    """
    sources = {name: scan_source(spark, source_dir, name) for name in STORED_SCHEMAS}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    tables = {name: f"`{schema}`.`{name}`" for name in sources}
    load = uuid.uuid4().hex
    folder = f"{state_root(spark)}/catalog/{schema}-{load}"
    for name, source in sources.items():
        source.write.parquet(f"{folder}/{name}")
    for name, table in tables.items():
        known = spark.catalog.tableExists(table)
        if known and spark.table(table).dtypes != sources[name].dtypes:
            spark.sql(f"ALTER TABLE {table} RENAME TO `{schema}`.`{name}_before_{load}`")
            known = False
        if known:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}/{name}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, f"{folder}/{name}", "parquet")
    counts = (
        spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
