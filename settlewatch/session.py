"""Session-level helpers: the run's as-of date and the shared checkpoint folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession


def as_of_date(spark: SparkSession, value: _dt.date | None = None) -> _dt.date:
    """The run's as-of date: the caller's, or today's date in the session time zone.

    Read once per run and passed on as a literal, so every output of the run carries the same
    date even if the run crosses midnight.
    """
    if value is not None:
        return value
    row = spark.sql("SELECT current_date() AS d").head()
    return row["d"]


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage, from the session's ``spark.checkpoint.dir``.

    When the session names none, a folder under the session's warehouse location is used. On a
    cluster that must not be a local folder, which other machines can't read.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def state_root(spark: SparkSession) -> str:
    """Stable shared folder for long-lived job state (stream progress, stored state tables).

    The session's ``spark.checkpoint.dir`` when set, else a folder under the warehouse location.
    Unlike the checkpoint folder of one session, it is the same across restarts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def input_bytes(spark: SparkSession, location: str, names: tuple[str, ...]) -> int:
    """Stored bytes of the named tables under ``location``, from file-system metadata only."""
    from .sources.scan import table_path

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(location, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


SCAN_BYTES = 128 * 1024 * 1024


def recommended_settings(
    stored_bytes: int,
    executor_cores: int,
    target_partition_bytes: int = 1024 * 1024 * 1024,
    shuffled_share: float = 0.3,
) -> dict[str, str]:
    """Session settings sized for ``stored_bytes`` of compressed Parquet input.

    Column pruning and map-side reduction leave about ``shuffled_share`` of the stored bytes to be
    shuffled. Shuffle partitions are sized so each holds about ``target_partition_bytes`` before adaptive execution coalesces small ones, and never fewer
    than two waves of tasks over ``executor_cores``. Adaptive execution, its skew-join split and
    partition coalescing stay on; broadcasts are left to adaptive execution's measured sizes.
    """
    shuffled = int(stored_bytes * shuffled_share)
    partitions = max(2 * executor_cores, -(-shuffled // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SCAN_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_BYTES),
    }
