"""Remove byte strings that already occur in an earlier document, found with suffix arrays.

A string of ``length`` bytes is a window. Equal windows must meet in one task, so each window is sent
to the task of its anchor, the smallest hash among the short byte runs inside it: equal windows have
equal anchors. Neighbouring windows mostly share theirs and travel together as one segment. First the
shards learn which anchors several documents hold (see ``shards``), so text that is not repeated never
travels. Whole copies of a document are told by hashes of their text and never travel either.

Most windows of a segment still occur once. Each task drops those whose hash no other window has, sorts
the suffixes of the text that is left and derives common prefixes from the Burrows-Wheeler
transform. Breadth-first backward extension visits the intervals of strings by increasing length, and
each new interval end settles one common prefix. It stops at ``length``: neighbours still unsettled
then share a whole window. The smallest document of such a group keeps its bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import mix
from .shards import REPORT, as_bytes, common_keys, deal, grouped, joined_bytes, listed, ranges, repeated, report, runs_of

GRAM = 16
#: Windows of one segment at most; a segment's hash reads that many plus a window of bytes.
SEGMENT = 64
#: Anchors with more runs than this send each window to a task of its own hash.
HOT = 20_000
BLOCK = 1 << 17
FACTOR = 0x9E3779B97F4A7C15


def _hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the hash of the GRAM bytes from there, and the smallest one in its window."""
    grams, lowest = (np.zeros(max(0, len(data) - n + 1), dtype=np.uint64) for n in (GRAM, length))
    for start in range(0, len(lowest), BLOCK):
        part = data[start : start + BLOCK + length - 1].astype(np.uint64) + np.uint64(1)
        for width in (1, 2, 4, 8):
            part = part[:-width] * np.uint64(pow(FACTOR, width, 1 << 64)) + part[width:]
        part = mix(part)
        grams[start : start + len(part)] = part
        width, size = 1, length - GRAM + 1
        while width < size:
            step = min(width, size - width)
            part = np.minimum(part[:-step], part[step:])
            width += step
        lowest[start : start + len(part)] = part
    return grams, lowest


class Texts:
    """The texts of one shard, with their runs of windows that share an anchor; ``known`` lists whole copies."""

    def __init__(self, table: pa.Table, known: pa.Table, length: int):
        self.data, self.offsets = joined_bytes(table, "text")
        self.ids = table["id"].to_numpy()
        self.length = length
        self.copied = np.isin(table["row"].to_numpy(), listed(known, "copies"))
        self.grams, lowest = _hashes(self.data, length)
        new = np.ones(len(self.data), dtype=bool)
        new[1 : len(lowest)] = lowest[1:] != lowest[:-1]
        new[len(lowest) + 1 :] = False
        tails = np.maximum(self.offsets[:-1], self.offsets[1:] - length + 1)
        new[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        new[tails[tails < len(new)]] = True
        starts = np.flatnonzero(new)
        owner = np.searchsorted(self.offsets, starts, side="right") - 1
        sizes = np.diff(np.append(starts, len(new)))
        whole = (starts < tails[owner]) & ~self.copied[owner]
        self.starts, self.sizes, self.owner = starts[whole], sizes[whole], owner[whole]
        self.anchors = lowest[self.starts]

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors and how many documents hold each."""
        order = np.argsort(self.anchors, kind="stable")
        anchors, owner = self.anchors[order], self.owner[order]
        starts, _ = runs_of(anchors)
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]))[: len(anchors)]
        return anchors[starts], np.add.reduceat(new.astype(np.int64), starts) if len(starts) else starts

    def segments(self, table: pa.Table) -> tuple[np.ndarray, ...]:
        """Start, windows, owner, hash and routing key of every segment under the common anchors of ``table``."""
        common, totals = listed(table, "keys"), listed(table, "totals")
        order = np.argsort(common)
        common, totals = common[order], totals[order]
        anchors = self.anchors.view(np.int64)
        at = np.minimum(np.searchsorted(common, anchors), max(0, len(common) - 1))
        shared = np.flatnonzero(common[at] == anchors) if len(common) else np.zeros(0, dtype=np.int64)
        hot = totals[at[shared]] > HOT
        step = np.where(hot, 1, SEGMENT)
        pieces = -(-self.sizes[shared] // step)
        run = np.repeat(np.arange(len(shared)), pieces)
        skipped = ranges(np.zeros(len(shared), dtype=np.int64), pieces) * step[run]
        starts = self.starts[shared][run] + skipped
        sizes = np.minimum(step[run], self.sizes[shared][run] - skipped)
        last = starts + sizes + self.length - 1 - GRAM
        keys = sizes.astype(np.uint64)
        for i in range(-(-(SEGMENT + self.length) // GRAM)):
            keys = mix(keys * np.uint64(FACTOR) + self.grams[np.minimum(starts + i * GRAM, last)])
        return starts, sizes, self.owner[shared][run], keys, np.where(hot[run], keys, self.anchors[shared][run])


def suffix_order(symbols: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``symbols`` (below 512) in order of the ``length`` symbols that start there, at least."""
    key = np.zeros(len(symbols), dtype=np.uint64)
    for i in range(7):
        key = key << np.uint64(9)
        key[: len(symbols) - i] |= symbols[i:].astype(np.uint64)
    width = 7
    while width < length:
        rank = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        key = (rank + np.uint64(1)) << np.uint64(32)
        key[:-width] |= rank[width:] + np.uint64(1)
        width *= 2
    return np.argsort(key, kind="stable")


def window_groups(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and a mask of those that don't share ``length`` symbols with the one before.

    ``symbols`` is a text over 1 to 256 in which 0 ends each part; only suffixes whose first ``length``
    symbols lie in one part are told apart for sure.
    """
    order = suffix_order(symbols, length)
    before = symbols[order - 1]
    rows = np.argsort(before, kind="stable")
    moved = np.empty(len(rows), dtype=np.int64)
    moved[rows] = np.arange(len(rows))
    same = before[rows[1:]] == before[rows[:-1]]
    following, previous = np.full(len(rows), len(rows)), np.full(len(rows), -1)
    following[rows[:-1][same]], previous[rows[1:][same]] = rows[1:][same], rows[:-1][same]
    settled = np.zeros(len(rows) + 1, dtype=bool)
    settled[[0, -1]] = True
    low, high = np.array([0]), np.array([len(rows)])
    for depth in range(length):
        inside, owner = ranges(low, high - low), np.repeat(np.arange(len(low)), high - low)
        if depth:
            text = before[inside] > 0
            inside, owner = inside[text], owner[text]
        low = np.sort(moved[inside[previous[inside] < low[owner]]])
        high = np.sort(moved[inside[following[inside] >= high[owner]]]) + 1
        new = ~settled[high]
        low, high = low[new], high[new]
        settled[high] = True
        if not len(high):
            break
    return order, settled[:-1]


def repeated_windows(symbols: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Those of ``windows``, positions in ``symbols``, whose ``length`` symbols other windows seem to have too.

    Windows are told apart by 64-bit hashes, so no repeated one is missed.
    """
    part, width = symbols.astype(np.uint64), 1
    while 2 * width <= length:
        part = part[:-width] * np.uint64(pow(FACTOR, width, 1 << 64)) + part[width:]
        width *= 2
    hashes = mix(mix(part[windows]) * np.uint64(FACTOR) + part[windows + length - width])
    order = np.argsort(hashes)
    same = np.diff(hashes[order], prepend=hashes[order[:1]] + np.uint64(1)) == 0
    same[:-1] |= same[1:]
    found = np.zeros(len(windows), dtype=bool)
    found[order] = same
    return windows[found]


SEGMENTS = (
    "bucket bigint, shard bigint, hashes array<bigint>, sizes array<bigint>, "
    "first array<bigint>, last array<bigint>, text binary"
)
REPEATS = "shard bigint, hashes array<bigint>, skip array<bigint>, sizes array<bigint>, first array<bigint>"


def _packed_segments(texts: Texts, common: pa.Table, shard: int, buckets: int) -> pa.Table:
    """The shard's distinct segments with their smallest and largest document, as rows of SEGMENTS."""
    starts, sizes, owner, keys, route = texts.segments(common)
    order = np.lexsort((texts.ids[owner], keys, route % np.uint64(buckets)))
    first, count = runs_of(keys[order])
    chosen = order[first]
    bucket = (route[chosen] % np.uint64(buckets)).astype(np.int64)
    lists = {
        "hashes": keys[chosen].view(np.int64),
        "sizes": sizes[chosen],
        "first": texts.ids[owner[chosen]],
        "last": texts.ids[owner[order[first + count - 1]]],
    }
    packed = grouped("bucket", bucket, lists, shard=shard)
    lengths = sizes[chosen] + texts.length - 1
    data = texts.data[ranges(starts[chosen], lengths)]
    cuts = np.append(runs_of(bucket)[0], len(bucket))
    offsets = np.append(0, np.cumsum(lengths))[cuts].astype(np.int32)
    text = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return packed.append_column("text", text)


def _share_holders(symbols: np.ndarray, holder: np.ndarray, windows: np.ndarray, length: int) -> None:
    """Give equal ``windows`` (ascending) the smallest ``holder`` among them; only their text is sorted."""
    if not len(windows):
        return
    first, sizes = runs_of(windows - np.arange(len(windows)))
    lengths = sizes + length - 1
    begins = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(begins[-1] + lengths[-1] + 1, dtype=symbols.dtype)
    text[ranges(begins, lengths)] = symbols[ranges(windows[first], lengths)]
    order, new = window_groups(text, length)
    least = np.full(len(text), np.iinfo(np.int64).max)
    places = ranges(begins, sizes)
    least[places] = holder[windows]
    least[order] = np.repeat(np.minimum.reduceat(least[order], np.flatnonzero(new)), runs_of(np.cumsum(new))[1])
    holder[windows] = least[places]


def _find_repeats(table: pa.Table, length: int) -> pa.Table:
    """Windows of each shard's segments that some document before the shard's last one holds."""
    hashes, sizes, last = (listed(table, c) for c in ("hashes", "sizes", "last"))
    _, chosen, own = np.unique(hashes, return_index=True, return_inverse=True)
    least = np.full(len(chosen), np.iinfo(np.int64).max)
    np.minimum.at(least, own, listed(table, "first"))
    data, _ = joined_bytes(table, "text")
    lengths = sizes + length - 1
    starts = np.cumsum(lengths) - lengths
    ends = np.cumsum(lengths[chosen] + 1)
    symbols = np.zeros(ends[-1], dtype=np.uint16)
    begins = ends - lengths[chosen] - 1
    symbols[ranges(begins, lengths[chosen])] = data[ranges(starts[chosen], lengths[chosen])] + np.uint16(1)

    holder = np.full(len(symbols), np.iinfo(np.int64).max)
    windows = ranges(begins, sizes[chosen])
    holder[windows] = np.repeat(least, sizes[chosen])
    _share_holders(symbols, holder, repeated_windows(symbols, windows, length), length)

    segment = np.repeat(np.arange(len(chosen)), sizes[chosen])
    first = holder[windows]
    fresh = np.append(True, (first[1:] != first[:-1]) | (segment[1:] != segment[:-1]))
    at = np.flatnonzero(fresh)
    size = np.diff(np.append(at, len(fresh)))
    skip = windows[at] - begins[segment[at]]
    spans = np.bincount(segment[at], minlength=len(chosen))
    picked = ranges((np.cumsum(spans) - spans)[own], spans[own])
    entry = np.repeat(np.arange(len(hashes)), spans[own])
    useful = first[at[picked]] < last[entry]
    picked, entry = picked[useful], entry[useful]
    lists = {"hashes": hashes[entry], "skip": skip[picked], "sizes": size[picked], "first": first[at[picked]]}
    return grouped("shard", repeated(table, "shard", "hashes")[entry], lists)


def _without_repeats(texts: Texts, answers: pa.Table) -> pa.Table:
    """Each document of a shard with its removed spans and the bytes that stay."""
    starts, _, owner, keys, _ = texts.segments(answers)
    hashes, skip, sizes, first = (listed(answers, c) for c in ("hashes", "skip", "sizes", "first"))
    order = np.argsort(hashes)
    known = hashes[order]
    keys = keys.view(np.int64)
    low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, side="right")
    entry, found = np.repeat(np.arange(len(keys)), high - low), order[ranges(low, high - low)]
    later = first[found] < texts.ids[owner[entry]]
    entry, found = entry[later], found[later]
    copies = np.flatnonzero(texts.copied & (np.diff(texts.offsets) >= texts.length))
    begin = np.append(starts[entry] + skip[found], texts.offsets[copies])
    end = np.append(starts[entry] + skip[found] + sizes[found] + texts.length - 1, texts.offsets[copies + 1])
    change = np.zeros(len(texts.data) + 1, dtype=np.int32)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    gone = np.cumsum(change[:-1]) > 0

    edges = gone.copy()
    edges[1:] &= ~gone[:-1]
    inner = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    edges[inner] = gone[inner]
    at = np.flatnonzero(edges)
    stops = gone.copy()
    stops[:-1] &= ~gone[1:] | edges[1:]
    lists = pa.array(np.searchsorted(at, texts.offsets).astype(np.int32))
    row = np.searchsorted(texts.offsets, at, side="right") - 1
    spans = (at - texts.offsets[row], np.flatnonzero(stops) + 1 - texts.offsets[row])
    left = np.append(0, np.cumsum(~gone))[texts.offsets].astype(np.int32)
    buffers = [None, pa.py_buffer(left), pa.py_buffer(texts.data[~gone])]
    return pa.table({
        "id": pa.array(texts.ids),
        "kept": pa.Array.from_buffers(pa.binary(), len(texts.ids), buffers),
        **{k: pa.ListArray.from_arrays(lists, pa.array(v)) for k, v in zip(("starts", "ends"), spans, strict=True)},
    })


def _copies(dealt: DataFrame) -> DataFrame:
    """For each shard the rows whose whole text a document with a smaller id has: list ``copies``.

    The smallest ids are written before they are joined, so that adaptive execution can split a text that
    very many documents have over several tasks.
    """
    prints = {"one": F.xxhash64("text"), "two": F.xxhash64("text", F.lit(1))}
    first = dealt.groupBy(*(c.alias(k) for k, c in prints.items())).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    first = first.filter("first < last").drop("last").checkpoint(eager=True)
    later = dealt.select("id", "row", "shard", *(c.alias(k) for k, c in prints.items())).join(first, list(prints))
    return later.filter("id > first").groupBy(F.col("shard").alias("shard")).agg(F.collect_list("row").alias("copies"))


def remove_repeated_bytes(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50
) -> DataFrame:
    """One row per document: id, ``kept`` (binary) and the removed spans, lists ``starts`` and ``ends``.

    A byte goes if a string of ``length`` bytes around it also occurs in a document with a smaller id,
    judged on the texts as given. Spans count bytes, ends are exclusive, and touching ones are one.
    Ids are integers; a null id counts as larger than all others. Rows with equal ids leave each other's
    text alone. Null and empty texts have nothing to remove and keep empty text. Strings never reach over
    the end of a document. ``length`` is at least GRAM.
    """
    checkpoint_dir(documents.sparkSession)
    largest = F.lit(np.iinfo(np.int64).max)
    texts = documents.select(F.coalesce(F.col(id_column).cast("bigint"), largest).alias("id"), as_bytes(text_column))
    dealt, shards = deal(texts.withColumn("row", F.xxhash64("id", "text")))
    buckets = 4 * shards

    def anchors(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        return report(key[0].as_py(), shards, *Texts(table, known, length).anchor_counts())

    def segments(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        return _packed_segments(Texts(table, known, length), known, key[0].as_py(), buckets)

    def rest(table: pa.Table, known: pa.Table) -> pa.Table:
        return _without_repeats(Texts(table, known, length), known)

    def told(known: DataFrame, function: Callable, schema: str) -> DataFrame:
        return dealt.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(function, schema)

    known = _copies(dealt)
    known = known.unionByName(common_keys(told(known, anchors, REPORT), at_least=2), allowMissingColumns=True)
    cut = told(known, segments, SEGMENTS)
    repeats = cut.groupBy("bucket").applyInArrow(lambda table: _find_repeats(table, length), REPEATS)
    known = known.unionByName(repeats, allowMissingColumns=True)
    result = told(known, rest, "id bigint, kept binary, starts array<bigint>, ends array<bigint>")
    kind = documents.schema[id_column].dataType
    return result.select(F.when(F.col("id") < largest, F.col("id")).cast(kind).alias(id_column), "kept", "starts", "ends")
