"""Deal texts over shards of bounded size, and tell each shard which of its keys are common overall.

Operators that look for rare coincidences in a large corpus can't send every key with its context
through the cluster. A shard therefore reports bare 64-bit keys with a count, once each however often
it holds them; the tasks that add the counts up answer only those shards that hold a common key. Keys
travel in lists, one list for each pair of shard and bucket, so a key that every document holds still
costs one entry a shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 8_000_000


def as_bytes(text_column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text")


def deal(texts: DataFrame, shard_bytes: int = SHARD_BYTES, alike: str | None = None) -> tuple[DataFrame, int]:
    """``texts`` with a column ``shard``, and the number of shards of about ``shard_bytes`` each.

    Texts with one value of ``alike``, such as a language, get shards of their own if they hold a hundredth
    of all bytes or more; there are at most a hundred such values. Their shards then hold fewer distinct keys.
    """
    sizes = texts.groupBy(alike or F.lit("")).agg(F.sum(F.octet_length("text")).alias("size")).toDF("value", "size")
    total = sizes.agg(F.sum("size")).head()[0] or 0
    large = sizes.filter(F.col("size") * 100 >= total).collect() if alike and total else []
    rest = total - sum(row["size"] for row in large)
    shards = rest // shard_bytes + 1
    part = F.xxhash64(*texts.columns)
    shard = F.pmod(part, F.lit(shards))
    for value, size in large:
        own = size // shard_bytes + 1
        shard = F.when(F.col(alike) == value, F.pmod(part, F.lit(own)) + shards).otherwise(shard)
        shards += own
    return texts.withColumn("shard", shard), shards


def joined_bytes(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, one row after another, and the offset where each row starts."""
    values = table[column].combine_chunks().cast(pa.large_binary())
    sizes = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", dtype=np.uint8)
    return data[sizes[0] : sizes[-1]], sizes - sizes[0]


def listed(table: pa.Table, column: str) -> np.ndarray:
    """All items of a list column, one row after another; null lists have none."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def repeated(table: pa.Table, column: str, lists: str) -> np.ndarray:
    """The value of ``column`` for each item of the list column ``lists``."""
    lengths = table[lists].combine_chunks().value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(table[column].to_numpy(), lengths)


def grouped(name: str, groups: np.ndarray, lists: dict[str, np.ndarray], **constants: int) -> pa.Table:
    """One row for each distinct value of ``groups``, with the items that belong to it as lists."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    starts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    offsets = pa.array(np.append(starts, len(groups)).astype(np.int32))
    columns = {name: pa.array(groups[starts].astype(np.int64))}
    columns |= {k: pa.array(np.full(len(starts), v, dtype=np.int64)) for k, v in constants.items()}
    columns |= {k: pa.ListArray.from_arrays(offsets, pa.array(v[order])) for k, v in lists.items()}
    return pa.table(columns)


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal neighbours start in ``values``, and how long they are."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return starts, np.diff(np.append(starts, len(values)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts`` and hold ``sizes`` numbers, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


REPORT = "bucket bigint, shard bigint, keys array<bigint>, counts array<bigint>"


def report(shard: int, buckets: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """A shard's distinct keys (unsigned) and their counts, as rows of REPORT."""
    lists = {"keys": keys.view(np.int64), "counts": counts.astype(np.int64)}
    return grouped("bucket", (keys % np.uint64(buckets)).astype(np.int64), lists, shard=shard)


def common_keys(reports: DataFrame, at_least: int) -> DataFrame:
    """For each shard those of its keys that reach ``at_least`` over all shards: lists ``keys``, ``totals``."""

    def run(table: pa.Table) -> pa.Table:
        keys, counts, shards = listed(table, "keys"), listed(table, "counts"), repeated(table, "shard", "keys")
        order = np.argsort(keys)
        starts, sizes = runs_of(keys[order])
        totals = np.repeat(np.add.reduceat(counts[order], starts), sizes)
        found = order[totals >= at_least]
        return grouped("shard", shards[found], {"keys": keys[found], "totals": totals[totals >= at_least]})

    return reports.groupBy("bucket").applyInArrow(run, "shard bigint, keys array<bigint>, totals array<bigint>")
