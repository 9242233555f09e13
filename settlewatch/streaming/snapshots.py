"""A stored table replaced once per micro-batch, safe to replay.

Micro-batch ``n`` writes the table's new content to ``<root>/epoch=<n>`` from the newest
committed content of an earlier batch plus batch ``n``. Replaying batch ``n`` after a failure
rewrites the same folder from the same inputs, so a replay changes nothing. A folder counts as
committed once Spark's writer has left its ``_SUCCESS`` marker in it. Folders written by
earlier batches of the same run are removed once two newer ones are committed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import state_root

_PREFIX = "epoch="


def file_system(spark: SparkSession, folder: str) -> tuple:
    """The file system that holds ``folder``, and the folder as its path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def default_state_dir(spark: SparkSession, job: str, *identity: str) -> str:
    """Stable shared folder for one job over one input, derived from the session settings."""
    digest = hashlib.sha1("\x00".join(identity).encode()).hexdigest()[:16]
    return f"{state_root(spark)}/settlewatch/{job}/{digest}"


class BucketedTable:
    """A keyed table in ``buckets`` parts, of which a micro-batch rewrites only those that it touches.

    Batch ``n`` writes the new content of its buckets to ``<root>/epoch=<n>/bucket=<b>``. A bucket's current
    content is its newest one in a committed batch, so replaying a batch changes nothing. The number of
    buckets is part of the folder's name: another number starts another table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = 64):
        self.spark, self.schema, self.buckets = spark, schema, buckets
        self.root = f"{root.rstrip('/')}/buckets-{buckets}"
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def _parts(self, before: int | None = None) -> dict[int, str]:
        """The folder with each bucket's content, as it was before batch ``before`` (a listing of names only)."""
        fs, root = file_system(self.spark, self.root)
        found = {}
        for epoch in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()) if fs.exists(root) else []:
            path = epoch.getPath()
            if not fs.exists(path.suffix("/_SUCCESS")) or before is not None and int(path.getName()[len(_PREFIX):]) >= before:
                continue
            for part in fs.listStatus(path):
                name = part.getPath().getName()
                if name.startswith("bucket="):
                    found[int(name[len("bucket="):])] = part.getPath().toString()
        return found

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts)

    def current(self) -> DataFrame:
        """All rows of the newest committed content."""
        return self._read(list(self._parts().values()))

    def merge(self, batch: DataFrame, epoch: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Add ``batch`` to the buckets of its keys and store ``combine`` of their rows as batch ``epoch``."""
        touched = [row["bucket"] for row in batch.select(self.bucket.alias("bucket")).distinct().collect()]
        parts = self._parts(before=epoch)
        stored = self._read([parts[b] for b in touched if b in parts])
        merged = combine(stored.unionByName(batch)).withColumn("bucket", self.bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/{_PREFIX}{epoch:012d}")


class EpochSnapshots:
    """One full snapshot of a table per committed micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def committed(self) -> list[int]:
        """Committed batch numbers, ascending (a listing of folder names only)."""
        fs, root = file_system(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker = status.getPath().suffix("/_SUCCESS")
                if fs.exists(marker):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def path(self, epoch: int) -> str:
        return f"{self.root}/{_PREFIX}{epoch:012d}"

    def read(self, epoch: int | None) -> DataFrame:
        """The snapshot of ``epoch``, or an empty table when there is none."""
        if epoch is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(epoch))

    def before(self, epoch: int) -> DataFrame:
        """Newest committed snapshot older than ``epoch``: the base batch ``epoch`` builds on."""
        older = [e for e in self.committed() if e < epoch]
        return self.read(older[-1] if older else None)

    def current(self) -> DataFrame:
        """The newest committed snapshot."""
        done = self.committed()
        return self.read(done[-1] if done else None)

    def write(self, df: DataFrame, epoch: int) -> None:
        """Store ``df`` as the snapshot of ``epoch`` (replacing a partial earlier attempt)."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            self.path(epoch)
        )
        self._written.append(epoch)
        self._drop_superseded()

    def _drop_superseded(self) -> None:
        keep = set(self.committed()[-2:])
        stale = [e for e in self._written if e not in keep and e < min(keep, default=0)]
        if not stale:
            return
        fs, _ = file_system(self.spark, self.root)
        jvm = self.spark.sparkContext._jvm
        for e in stale:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(e)), True)
            self._written.remove(e)
