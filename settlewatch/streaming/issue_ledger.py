"""The issue ledger kept current from stored latest messages instead of whole feeds.

The three feeds, the payment errors and the overrides are read as streams of appended rows. Of a
feed only the latest message of each group can ever matter, so each micro-batch merges its rows into
a stored table of such messages, together with all errors and overrides, and rewrites only the
buckets of the invoices that it touches. No batch reads a feed again.

Ages change every day and invoices are closed without a message, so the ledger itself is worked out
from the stored messages and the other tables as they are, once per run and for any date. It is
validated and written before it is returned. Progress is checkpointed and merges are safe to replay,
so stopping and restarting neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, Config
from ..functions.canonical import canonical_spellings, canonicalize
from ..operators.latest import latest_per_key
from ..plans.ledger import issue_ledger
from ..schemas import LEDGER_SCHEMA, SOURCE_SCHEMAS
from ..sources.scan import conform_source, scan_source, sources_from_frames, stored_path
from .latest import feed_stream, run_available
from .snapshots import BucketedTable, default_state_dir

STREAMED_TABLES = (
    "payment_requests",
    "post_confirmations",
    "close_confirmations",
    "payment_errors",
    "review_overrides",
)
#: Rows of all streamed tables in one: the name of the table, and every column that one of them has.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField("source_table", T.StringType())]
    + list({field.name: field for name in STREAMED_TABLES for field in SOURCE_SCHEMAS[name].fields}.values())
)


def as_messages(rows: DataFrame, name: str) -> DataFrame:
    """Rows of one streamed table in the columns of MESSAGE_SCHEMA; those without an invoice never matter."""
    typed = conform_source(rows, SOURCE_SCHEMAS[name], name).where(F.col("invoice_id").isNotNull())
    own = set(typed.columns)
    return typed.select(
        F.lit(name).alias("source_table"),
        *(F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields[1:]),
    )


def latest_messages(messages: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Of each feed the latest message per group, and every error and override.

    Errors and overrides have no feed id, so all of an invoice's rows tie for the latest.
    """
    result = canonicalize("result_type", canonical_spellings(config)["post_confirmations.result_type"])
    grouped = messages.withColumns({"_result": result, "_check": F.col("check_number")})
    return latest_per_key(grouped, ["source_table", "invoice_id", "_result", "_check"]).select(*messages.columns)


def ledger_from_messages(
    spark: SparkSession, source_dir: str, messages: DataFrame, as_of: _dt.date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The validated issue ledger of stored messages and the remaining tables of ``source_dir``."""
    frames = {
        name: messages.where(F.col("source_table") == name).select(*schema.names)
        if name in STREAMED_TABLES
        else scan_source(spark, source_dir, name)
        for name, schema in SOURCE_SCHEMAS.items()
    }
    return issue_ledger(sources_from_frames(frames, config), as_of, config, validate=True)


def run_issue_ledger(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date,
    state_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    max_files: int | None = None,
) -> DataFrame:
    """Merge everything that arrived since the last run, then write and return the ledger as of ``as_of``.

    One ``state_dir`` serves every date. Each run writes the ledger to a folder of its own below it, so readers
    of an earlier one are not disturbed; old folders stay until their owner removes them. A catalog schema that
    was loaded anew needs a new ``state_dir``; the default one changes with the load.
    """
    root = state_dir or default_state_dir(spark, "issue_ledger_messages", stored_path(spark, source_dir, "payment_requests"))
    store = BucketedTable(spark, f"{root}/messages", MESSAGE_SCHEMA, "invoice_id")
    streams = [as_messages(feed_stream(spark, source_dir, name, max_files), name) for name in STREAMED_TABLES]
    run_available(
        reduce(DataFrame.unionByName, streams),
        lambda batch, epoch: store.merge(batch, epoch, lambda rows: latest_messages(rows, config)),
        f"{root}/progress",
    )
    target = f"{root}/ledger/{as_of.isoformat()}-{uuid.uuid4().hex}"
    ledger_from_messages(spark, source_dir, store.current(), as_of, config).write.parquet(target)
    return spark.read.schema(LEDGER_SCHEMA).parquet(target)
