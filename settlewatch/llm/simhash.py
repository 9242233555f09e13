"""Group near-duplicate texts by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits; texts link when theirs differ in at most ``max_bits``. Such a pair
differs in at most half as many bits in one half of the fingerprint, so one tree is grown over the
left halves and one over the right halves, with the smaller radius. Each tree level has a vantage
point and sends a fingerprint in or out by its Hamming distance to that point. The vantage points
are rows of a Hadamard matrix: they lie 16 bits apart from each other, so the levels split
independently. By the triangle inequality a partner can only be in another shard when the
fingerprint lies within the radius of a boundary; only then is it sent there as well. Shards
compare their members exactly, on all 64 bits.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import map_texts
from .components import connected_components

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHARD_SIZE = 4096
HALF_BITS = 32


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash over the XXH64 hashes (seed 42) of a text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = WORD.findall(text.encode().lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    pairs = zip(starts[: len(starts) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in pairs], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def vantage_points(levels: int) -> list[int]:
    """Points of 32 bits that lie 16 bits apart from each other: rows of a Hadamard matrix."""
    return [sum(((row & bit).bit_count() & 1) << bit for bit in range(HALF_BITS)) for row in range(1, levels + 1)]


def _shards(prints: np.ndarray, levels: int, radius: int) -> pd.DataFrame:
    """Each fingerprint's own shard in both trees, and the later shards within ``radius`` of it."""
    middle = HALF_BITS // 2
    frames = []
    for tree, shift in enumerate((0, 32)):
        half = (prints.view(np.uint64) >> np.uint64(shift)).astype(np.uint32)
        row, shard, home = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64), np.ones(len(prints), dtype=bool)
        for point in vantage_points(levels):
            distance = np.bitwise_count(half[row] ^ np.uint32(point)).astype(np.int64)
            outside = distance >= middle
            near = np.where(outside, distance - radius < middle, distance + radius >= middle)
            shard = np.concatenate([shard * 2 + outside, shard[near] * 2 + ~outside[near]])
            row = np.concatenate([row, row[near]])
            home = np.concatenate([home, np.zeros(near.sum(), dtype=bool)])
        own = np.zeros(len(prints), dtype=np.int64)
        own[row[home]] = shard[home]
        keep = home | (shard > own[row])
        frames.append(pd.DataFrame({"shard": shard[keep] * 2 + tree, "print": prints[row[keep]], "home": home[keep]}))
    return pd.concat(frames)


def _spanning_links(rows: np.ndarray, members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within ``max_bits``: each row with the head of its group.

    ``members`` are the positions in ``rows`` to compare every row with.
    """
    head = np.arange(len(rows))
    targets = rows[members]
    step = max(1, 4_000_000 // max(1, len(members)))
    for start in range(0, len(rows), step):
        near = np.bitwise_count(rows[start : start + step, None] ^ targets[None, :]) <= max_bits
        found = near.sum(axis=1)
        self_hits = np.isin(np.arange(start, min(start + step, len(rows))), members)
        for i in np.flatnonzero(found > self_hits):
            heads = np.unique(np.append(head[members[near[i]]], head[start + i]))
            if len(heads) > 1:
                head[np.isin(head, heads)] = heads[0]
    linked = np.flatnonzero(head != np.arange(len(rows)))
    return rows[linked], rows[head[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join every two distinct fingerprints within ``max_bits`` by a path.

    ``prints`` has one row per distinct fingerprint, column ``print``. The trees get deeper as the
    table grows, so that a shard keeps about SHARD_SIZE members. A shard with more, such as one
    large group of near copies, is cut into blocks, and each block meets all rows of its shard.
    """
    count = prints.count()
    levels = min(HALF_BITS - 1, max(0, int(np.ceil(np.log2(max(1, count) / SHARD_SIZE)))))

    def deal(batches):
        for batch in batches:
            yield _shards(batch["print"].to_numpy(dtype=np.int64), levels, max_bits // 2)

    dealt = prints.select("print").mapInPandas(deal, "shard bigint, print bigint, home boolean")
    blocks = (
        dealt.groupBy("shard")
        .agg(F.ceil(F.count_if("home") / (4 * SHARD_SIZE)).alias("blocks"))
        .filter("blocks > 1")
    )
    block = F.when(F.col("home"), F.pmod(F.xxhash64("print"), F.col("blocks"))).otherwise(-1)
    dealt = (
        dealt.join(blocks, "shard", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", block)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("shard", "block", "print", (F.col("own") == F.col("block")).alias("member"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows = group["print"].to_numpy(dtype=np.int64).view(np.uint64)
        a, b = _spanning_links(rows, np.flatnonzero(group["member"].to_numpy()), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("shard", "block").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document's own included. Null and
    empty texts have fingerprint zero and link like any other. Rows with a null id get the smallest
    id of their group, or null in a group without one. Equal texts share one fingerprint, so large
    groups of exact copies cost no comparisons.
    """
    checkpoint_dir(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()

    def run(part: pd.DataFrame) -> pd.DataFrame:
        prints = np.array([fingerprint(t, shingle) for t in part["text"]], dtype=np.uint64)
        return pd.DataFrame({"id": part["id"], "print": prints.view(np.int64)})

    source = documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    hashed = map_texts(source, "text", run, f"id {kind}, print bigint").checkpoint(eager=True)
    distinct = hashed.groupBy("print").agg(F.min("id").alias("least")).checkpoint(eager=True)
    roots = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = grouped.join(smallest, "root").select("print", "component_id")
    return hashed.join(classes, "print").select(
        F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id"
    )
