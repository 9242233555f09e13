"""Delete line runs that repeat earlier ones, found with a suffix array over line ids.

A line's id is the hash of its trimmed text; lines without words are left out, so every line has a
word at least. The suffix array is built by prefix doubling: a suffix is first ranked by its first
line, then by its first two, four and more, each time by sorting pairs of earlier ranks across the
cluster. Suffixes that agree in their first lines form an interval of the array, and its first
member in document order is the original.

A document can repeat itself, and in a refrain the copies overlap their original. Inside one document
the lines of originals therefore stay; only copies of an earlier document's text go as a whole.

Only runs with ``min_words`` words or more count. Such a run is covered exactly by the shortest
runs with that many words which begin at one of its lines or end at one. A shortest run has at
most ``min_words`` lines, so a handful of doublings suffices however long documents are, and its
interval is named by the ranks of the two power-of-two blocks that cover it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import flatten, hash_strings, map_texts


ORIGINAL, INNER, COPY = range(3)


def _with_key(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``documents`` with ``doc``, a hash of id and text; equal rows share it."""
    return documents.withColumn("doc", F.xxhash64(id_column, F.xxhash64(text_column)))


def _lines(documents: DataFrame, kind: str) -> DataFrame:
    """Lines with words: document, place among them, hash and word count."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        lines, offsets = flatten([[s for s in map(str.strip, t.split("\n")) if s] for t in part["text"]])
        counts = np.diff(offsets)
        owner = np.repeat(np.arange(len(part)), counts)
        return part[["id", "doc"]].iloc[owner].assign(
            pos=np.arange(len(lines)) - offsets[owner],
            line=hash_strings(lines).view(np.int64),
            words=[len(s.split()) for s in lines],
        )

    return map_texts(documents, "text", run, f"id {kind}, doc bigint, pos int, line bigint, words int")


def _shortest_runs(lines: DataFrame, kind: str, min_words: int) -> DataFrame:
    """Runs with just ``min_words`` words that begin or end at each line: document, ``start``, ``size``.

    ``lines`` holds repeated lines only, so a gap in ``pos`` ends a run.
    """

    def run(batches):
        for batch in batches:
            pos, offsets = flatten(batch["pos"].tolist())
            owner = np.repeat(np.arange(len(batch)), np.diff(offsets))
            pos, words = np.array(pos, dtype=np.int64), np.concatenate(batch["words"].tolist())
            broken = np.ones(len(pos), dtype=bool)
            broken[1:] = (owner[1:] != owner[:-1]) | (pos[1:] != pos[:-1] + 1)
            group, at = np.cumsum(broken), np.arange(len(pos))
            total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
            last = np.searchsorted(total, total[:-1] + min_words) - 1
            first = np.searchsorted(total, total[1:] - min_words, side="right") - 1
            ahead = (last < len(pos)) & (group[np.minimum(last, len(pos) - 1)] == group)
            behind = (first >= 0) & (group[np.maximum(first, 0)] == group)
            start = np.concatenate([at[ahead], first[behind]])
            size = np.concatenate([last[ahead], at[behind]]) - start + 1
            found = batch[["id", "doc"]].iloc[owner[start]].assign(start=pos[start], size=size)
            yield found.drop_duplicates(["doc", "start", "size"])

    places = F.array_sort(F.collect_set(F.struct("pos", "words"))).alias("places")
    grouped = lines.groupBy("id", "doc").agg(places).select("id", "doc", "places.pos", "places.words")
    return grouped.mapInPandas(run, f"id {kind}, doc bigint, start int, size int")


def _doubled(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks by the first ``2 * length`` lines, from ranks by the first ``length``.

    The distinct pairs of ranks are sorted across the cluster and numbered in that order, then
    written, so that every reader sees the same numbers.
    """
    later = ranks.select("doc", (F.col("pos") - length).alias("pos"), F.col("rank").alias("next"))
    pairs = ranks.join(later, ["doc", "pos"])
    order = pairs.select("rank", "next").distinct().repartitionByRange("rank", "next")
    order = order.sortWithinPartitions("rank", "next").withColumn("both", F.monotonically_increasing_id())
    return pairs.join(order.checkpoint(eager=True), ["rank", "next"]).select("doc", "pos", F.col("both").alias("rank"))


def _repeated_runs(documents: DataFrame, kind: str, min_words: int) -> DataFrame:
    """Repeated runs: ``doc``, ``start``, ``size`` and ``kind``.

    ``kind`` is ORIGINAL for the first occurrence, INNER for a later one in the same document and COPY for one
    in another document.

    Counts are written before they are joined, so that adaptive execution can split a very
    frequent line over several tasks.
    """
    lines = _lines(documents, kind).checkpoint(eager=True)
    repeated = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("line")
    lines = lines.join(repeated.checkpoint(eager=True), "line")
    lines = lines.checkpoint(eager=True)
    runs = _shortest_runs(lines, kind, min_words).checkpoint(eager=True)
    ranks = lines.join(runs.select("doc").distinct(), "doc", "left_semi")
    ranks = ranks.select("doc", "pos", F.col("line").alias("rank")).distinct()
    place, interval = F.struct("id", "doc", "start"), ["size", "head", "tail"]
    found, length = [], 1
    while True:
        head = ranks.select("doc", F.col("pos").alias("start"), F.col("rank").alias("head"))
        tail = ranks.select("doc", F.col("pos").alias("last"), F.col("rank").alias("tail"))
        named = runs.filter(F.col("size").between(length, 2 * length - 1))
        named = named.withColumn("last", F.col("start") + F.col("size") - length)
        named = named.join(head, ["doc", "start"]).join(tail, ["doc", "last"])
        original = named.groupBy(*interval).agg(F.min(place).alias("original"), F.count(F.lit(1)).alias("n"))
        original = original.filter("n > 1").drop("n").checkpoint(eager=True)
        first = F.when(place == F.col("original"), ORIGINAL).when(F.col("doc") == F.col("original.doc"), INNER)
        found.append(named.join(original, interval).select("doc", "start", "size", first.otherwise(COPY).alias("kind")))
        longer = runs.filter(F.col("size") >= 2 * length).select("doc").distinct()
        if longer.isEmpty():
            return reduce(DataFrame.union, found)
        ranks = _doubled(ranks.join(longer, "doc", "left_semi"), length).checkpoint(eager=True)
        length *= 2


def _without_runs(text: str, runs: np.ndarray) -> tuple[str, int]:
    """``text`` without its copied lines and the blank lines after them, and how many lines with words went.

    ``runs`` has a row for each run: start and size in lines with words, and kind.
    """
    lines = text.split("\n")
    filled = np.array([bool(s.strip()) for s in lines])
    covered = np.zeros((3, filled.sum() + 1), dtype=np.int64)
    starts, sizes, kinds = runs.T
    np.add.at(covered, (kinds, starts), 1)
    np.add.at(covered, (kinds, starts + sizes), -1)
    original, inner, copy = np.cumsum(covered, axis=1) > 0
    gone = copy | (inner & ~original)
    place = np.cumsum(filled) - 1
    return "\n".join(s for s, p in zip(lines, place, strict=True) if p < 0 or not gone[p]), int(gone.sum())


def drop_repeated_runs(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50
) -> DataFrame:
    """``documents`` without the later copies of line runs of ``min_words`` words or more.

    All columns stay; ``text_column`` loses the repeated lines, and the column ``lines_dropped`` counts them
    (blank lines excluded); it replaces one of that name. Documents are ordered by id, null ids first, and the
    first one with a run keeps it. A run that one document repeats, such as a refrain, stays there once, and
    whole even where its copies overlap. A text that loses every line becomes empty. Null and empty texts stay
    as they are. Rows that are equal in id and text count as one document. Lines compare without the blanks
    around them.
    """
    checkpoint_dir(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    runs = _repeated_runs(_with_key(source, "id", "text").select("id", "doc", "text"), kind, min_words)
    copied = runs.groupBy("doc").agg(F.collect_set(F.struct("start", "size", "kind")).alias("runs"), F.max("kind").alias("last"))
    copied = copied.filter(F.col("last") > ORIGINAL).select("doc", "runs.start", "runs.size", "runs.kind")

    @F.pandas_udf("text string, dropped int")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series, kinds: pd.Series) -> pd.DataFrame:
        rows = zip(texts, starts, sizes, kinds, strict=True)
        found = [(None, 0) if t is None else _without_runs(t, np.column_stack(runs)) for t, *runs in rows]
        return pd.DataFrame(found, columns=["text", "dropped"])

    # The columns of ``documents`` travel in a struct, apart from those of the runs.
    whole = documents.select(F.struct("*").alias("row"), F.xxhash64(id_column, F.xxhash64(text_column)).alias("doc"))
    joined = whole.join(copied, "doc", "left")
    text = F.col("row").getField(text_column)
    affected = F.col("start").isNotNull()
    joined = joined.withColumn("cut", cut(F.when(affected, text), "start", "size", "kind"))
    columns = {c: F.col("row").getField(c) for c in documents.columns}
    columns[text_column] = F.when(affected, F.col("cut.text")).otherwise(text)
    columns["lines_dropped"] = F.when(affected, F.col("cut.dropped")).otherwise(0)
    return joined.select(*(value.alias(name) for name, value in columns.items()))
