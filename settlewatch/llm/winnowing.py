"""Find benchmark passages in training texts by winnowed fingerprints, then mark their exact words.

Benchmark items are cut into windows of ``window`` consecutive words; an item with fewer words is
one window. Winnowing keeps the smallest hash of the short word runs (grams) inside each window.
The choice depends on the window's words alone, so a document that holds the window holds the same
fingerprint: no shared window can be missed. Documents meet items in a join on fingerprints; each
hit is then extended over the document's own words by comparing whole windows.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import flatten, gram_hashes, hash_strings, inside, map_texts, mix

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: str) -> list[bytes]:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return WORD.findall(text.encode().lower())


def winnow(words: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``span`` words, and the list that each one belongs to.

    A run's fingerprint is its smallest gram hash; neighbours that share it give one.
    """
    gram = (span + 1) // 2
    hashes = gram_hashes(words, gram)
    runs = len(words) - span + 1
    if runs <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    smallest = hashes[:runs].copy()
    for i in range(1, span - gram + 1):
        np.minimum(smallest, hashes[i : i + runs], out=smallest)
    at = np.flatnonzero(inside(offsets, span))
    smallest = smallest[at]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1])
    return mix(smallest[new] + np.uint64(span)).view(np.int64), owner[new]


def _fingerprints(df: DataFrame, schema: str, spans, columns: list[str]) -> DataFrame:
    """Each row's ``columns`` with its fingerprints; ``spans`` gives the run lengths for a word count."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        words, offsets = flatten([_words(t) for t in part["text"]])
        hashes, counts = hash_strings(words), np.diff(offsets)
        found, owners = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for span, fits in spans(counts):
            own = np.repeat(fits, counts)
            short = np.concatenate([[0], np.cumsum(np.where(fits, counts, 0))])
            prints, owner = winnow(hashes[own], short, span)
            found.append(prints)
            owners.append(owner)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(1, len(part)))
        return part[columns].assign(prints=np.split(np.concatenate(found)[order], cuts))

    return map_texts(df, "text", run, schema)


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` (words inside benchmark windows), ``items``.

    ``items`` lists the ids, as strings in order, of the benchmark items whose windows occur; null
    ids are left out of it. Null and empty texts have no words and hit nothing; an empty benchmark
    leaves every document clean. Repeated rows are each judged by their own text. Only documents
    that share a fingerprint are read a second time for the exact comparison.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    kind = documents.schema[id_column].dataType.simpleString()
    docs = documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text").withColumn(
        "version", F.xxhash64("text")
    )
    items = benchmark.selectExpr(f"CAST(`{item_column}` AS string) AS item", f"`{item_text_column}` AS text")
    # Fingerprints carry this key, and each text is fetched once per document; equal keys only add a comparison.
    items = items.distinct().withColumn("item_key", F.xxhash64("item", "text"))

    item_prints = _fingerprints(
        items,
        "item_key bigint, prints array<bigint>",
        lambda counts: [(n, counts >= n if n == window else counts == n) for n in range(1, window + 1)],
        ["item_key"],
    ).select("item_key", F.explode("prints").alias("print")).distinct()
    shortest = _item_spans(items, window)

    doc_prints = _fingerprints(
        docs,
        f"id {kind}, version bigint, prints array<bigint>",
        lambda counts: [(n, counts >= n) for n in shortest],
        ["id", "version"],
    ).select("id", "version", F.explode("prints").alias("print"))
    candidates = (
        doc_prints.join(item_prints, "print")
        .select("id", "version", "item_key")
        .distinct()
        .join(items.withColumnRenamed("text", "item_text"), "item_key")
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("item", "item_text")).alias("found"))
        .checkpoint(eager=True)
    )
    same = [F.col("d.id").eqNullSafe(F.col("c.id")), F.col("d.version") == F.col("c.version")]
    suspects = docs.alias("d").join(candidates.alias("c"), same).select("d.id", "d.version", "d.text", "c.found")
    hits = _extend_hits(suspects, kind, window).dropDuplicates(["id", "version"])
    counted = map_texts(
        docs,
        "text",
        lambda part: part[["id", "version"]].assign(n_words=[len(_words(t)) for t in part["text"]]),
        f"id {kind}, version bigint, n_words bigint",
    )
    same = [F.col("d.id").eqNullSafe(F.col("h.id")), F.col("d.version") == F.col("h.version")]
    return counted.alias("d").join(hits.alias("h"), same, "left").select(
        F.col("d.id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _item_spans(items: DataFrame, window: int) -> list[int]:
    """The window lengths that occur in the benchmark: at most ``window`` numbers."""
    lengths = map_texts(
        items,
        "text",
        lambda part: pd.DataFrame({"n": [min(window, len(_words(t))) for t in part["text"]]}),
        "n int",
    )
    return sorted(r["n"] for r in lengths.filter("n > 0").distinct().collect())


def _extend_hits(suspects: DataFrame, kind: str, window: int) -> DataFrame:
    """Compare whole windows of each suspect text with those of its candidate items."""

    def hit_words(text: str, found: list) -> tuple[int, list[str]]:
        words = _words(text)
        places: dict[int, dict[tuple, list[int]]] = {}
        covered, items = np.zeros(len(words) + 1, dtype=np.int64), set()
        for entry in found:
            own = _words(entry["item_text"] or "")
            span = min(window, len(own))
            if span not in places:
                places[span] = {}
                for i in range(len(words) - span + 1):
                    places[span].setdefault(tuple(words[i : i + span]), []).append(i)
            for key in {tuple(own[i : i + span]) for i in range(len(own) - span + 1)}:
                for i in places[span].get(key, ()):
                    covered[i] += 1
                    covered[i + span] -= 1
                    items.add(entry["item"])
        return int((np.cumsum(covered)[:-1] > 0).sum()), sorted(x for x in items if x is not None)

    def run(part: pd.DataFrame) -> pd.DataFrame:
        found = [hit_words(t, f) for t, f in zip(part["text"], part["found"], strict=True)]
        return part[["id", "version"]].assign(n_hit=[n for n, _ in found], items=[i for _, i in found])

    return map_texts(suspects, "text", run, f"id {kind}, version bigint, n_hit bigint, items array<string>")
