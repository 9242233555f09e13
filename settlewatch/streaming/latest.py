"""Latest-message state kept current while feeds arrive as streams of appended rows.

Each feed folder is read as a Structured Streaming file source; every micro-batch is merged
into a stored state table through ``foreachBatch``. Progress lives in a checkpoint folder, so a
stopped job resumes where it left off, and each batch's state write is replay-safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, Config
from ..functions.canonical import canonical_spellings, canonicalize
from ..operators.latest import latest_per_key
from ..schemas import FEED_GROUPS, SOURCE_SCHEMAS
from ..sources.scan import conform_source, stored_path, stored_table
from .snapshots import EpochSnapshots, default_state_dir, file_system

LATEST_ID_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("group_value", T.StringType()),
        T.StructField("feed_id", T.LongType()),
    ]
)


def feed_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table read as a stream of appended Parquet files, with the stored schema.

    A table stored as a folder streams that folder's files; a table stored as one file streams
    that file from its parent folder. Of a catalog schema the table's own folder is streamed.
    """
    path = stored_path(spark, source_dir, name)
    reader = spark.readStream.schema(stored_table(spark, source_dir, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, folder = file_system(spark, path)
    if fs.getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    parent, _, base = path.rpartition("/")
    return reader.option("pathGlobFilter", base).parquet(parent or "/")


def merge_latest_rows(state: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored latest rows merged with a batch: rows of each key's highest id, copies kept.

    A late row with a higher id replaces the state whatever its time; a lower id changes
    nothing. The result equals ``latest_per_key`` over every row seen so far.
    """
    return latest_per_key(state.unionByName(batch), keys)


def merge_latest_ids(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored per-group maxima merged with a batch of (feed, invoice, group, id) rows.

    Max is idempotent and order-free, so any split of the feeds into batches, in any order,
    and any replay of a batch give the same state.
    """
    return (
        state.unionByName(batch)
        .groupBy("feed", "invoice_id", "group_value")
        .agg(F.max("feed_id").alias("feed_id"))
    )


def feed_group_ids(name: str, rows: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """A feed's rows as (feed, invoice_id, group_value, feed_id), group value canonical."""
    groups = FEED_GROUPS[name]
    if len(groups) > 1:
        value = F.col(groups[1])
        if name == "post_confirmations":
            value = canonicalize(value, canonical_spellings(config)["post_confirmations.result_type"])
    else:
        value = F.lit(None).cast("string")
    return rows.select(
        F.lit(name).alias("feed"), "invoice_id", value.alias("group_value"), "feed_id"
    )


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], progress_dir: str) -> None:
    """Hand everything that a stream holds now to ``handler``, batch by batch, and keep the progress."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", progress_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_latest_requests(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream ``payment_requests`` into a stored latest-request table and return that table.

    Processes everything available now and stops; calling it again resumes from the stored
    progress, so rows already merged are not merged twice.
    """
    root = state_dir or default_state_dir(spark, "latest_requests", stored_path(spark, source_dir, "payment_requests"))
    schema = SOURCE_SCHEMAS["payment_requests"]
    store = EpochSnapshots(spark, root + "/state", schema)

    def upsert(batch: DataFrame, epoch: int) -> None:
        rows = conform_source(batch, schema, "payment_requests")
        store.write(merge_latest_rows(store.before(epoch), rows, ["invoice_id"]), epoch)

    run_available(feed_stream(spark, source_dir, "payment_requests", max_files), upsert, root + "/progress")
    return store.current()


def run_latest_message_ids(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    max_files: int | None = None,
) -> DataFrame:
    """Stream all three feeds into one stored table of latest ids per group; return it."""
    root = state_dir or default_state_dir(spark, "latest_message_ids", stored_path(spark, source_dir, "payment_requests"))
    store = EpochSnapshots(spark, root + "/state", LATEST_ID_SCHEMA)
    streams = [
        feed_group_ids(
            name,
            feed_stream(spark, source_dir, name, max_files).select(
                F.col("invoice_id").cast("string"),
                *[F.col(g).cast("string") for g in FEED_GROUPS[name][1:]],
                F.col("feed_id").cast("bigint"),
            ),
            config,
        )
        for name in FEED_GROUPS
    ]
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)

    def upsert(batch: DataFrame, epoch: int) -> None:
        store.write(merge_latest_ids(store.before(epoch), batch), epoch)

    run_available(stream, upsert, root + "/progress")
    return store.current()
