"""Audit how the vocabulary of each source departs from that of its language and of other sources.

Terms that occur equally often in a source and equally often in its language form a cell and have one
value, so values are computed and ranked by cell. The running number of terms in the ranked cells tells
which of them reach the list of top terms; only these are expanded into terms again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import flatten, text_slices

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Characters whose counts are summed up before they leave a task, and those taken apart at once.
SLICE_CHARS = 8_000_000
WORD_CHARS = 1_000_000
#: Terms times sources that one task compares at once.
BLOCK_CELLS = 250_000


def _sum_terms(group: np.ndarray, codes: np.ndarray, terms: np.ndarray, n: np.ndarray, docs: np.ndarray | None = None):
    """Group, term, ``n`` and ``docs`` (one each if not given), summed up for each group and code of a term."""
    keys, own = np.unique(group * len(terms) + codes, return_inverse=True)
    group, codes = np.divmod(keys, max(1, len(terms)))
    return group, terms[codes], *(np.bincount(own, values, len(keys)).astype(np.int64) for values in (n, docs))


def _terms_of(part: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Group, term, occurrences and documents of the terms in a few texts."""
    terms, offsets = flatten([TERM.findall(t.encode().lower()) for t in part["text"]])
    codes, unique = pd.factorize(np.array(terms, dtype=object))
    document = np.repeat(np.arange(len(part)), np.diff(offsets))
    pairs, counts = np.unique(document * len(unique) + codes, return_counts=True)
    document, codes = np.divmod(pairs, max(1, len(unique)))
    return _sum_terms(part["group"].to_numpy()[document], codes, unique, counts)


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term in each source and language, and the documents that hold it.

    Every word of a text is an object while it is counted, so few texts are taken apart at a time.
    """
    for batch in batches:
        batch["group"], names = pd.factorize(pd.MultiIndex.from_frame(batch[["lang", "source"]]))
        for part in text_slices(batch, "text", SLICE_CHARS):
            counted = [_terms_of(few) for few in text_slices(part, "text", WORD_CHARS)]
            group, terms, n, docs = map(np.concatenate, zip(*counted, strict=True))
            group, terms, n, docs = _sum_terms(group, *pd.factorize(terms), n, docs)
            lang, source = (names.get_level_values(i)[group] for i in (0, 1))
            yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n": n, "docs": docs})


def _share(count: str, total: str) -> Column:
    """A term's share of a vocabulary in billionths, smoothed and rounded down, plus one."""
    return F.expr(f"1 + CAST(1000000000 AS decimal(10)) * ({count} + 2) DIV ({total} + 2 * CAST(vocabulary AS decimal(19)))")


def _compare_sources(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of every two sources over a block of terms, with shares worked out once for each count."""
    place = {name: i for i, name in enumerate(sources["source"].to_pylist())}
    terms = counts["term"].combine_chunks().dictionary_encode()
    known, cell = np.unique(np.append(0, counts["n"].to_numpy()), return_inverse=True)
    cells = np.zeros((len(place), len(terms.dictionary)), dtype=np.int64)
    cells[[place[s] for s in counts["source"].to_pylist()], terms.indices.to_numpy()] = cell[1:]
    totals = [max(1, n + 2 * v) for n, v in zip(sources["total"].to_pylist(), sources["vocabulary"].to_pylist(), strict=True)]
    shares = np.array([[1 + 10**9 * (n + 2) // total for n in known.tolist()] for total in totals], dtype=np.int64)
    shares = np.take_along_axis(shares, cells, axis=1)
    values = np.zeros((len(place), len(place)), dtype=np.int64)
    for i, own in enumerate(shares):
        values[i, i:] = values[i:, i] = ((shares[i:] - own) ** 2 // (shares[i:] + own)).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(place), dtype=bool))
    return pa.table({
        "lang": pa.repeat(sources["lang"][0], len(one)),
        "source": sources["source"].take(pa.array(one)),
        "item": sources["source"].take(pa.array(other)),
        "value": pa.array(values[one, other]),
    })


def _source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Every two sources of a language with the sum of their terms' values, ranked by it.

    A task compares all sources over one block of terms and returns a sum for each two of them.
    """
    sizes = groups.groupBy("lang").agg(F.expr(f"max(vocabulary) * count(1) DIV {BLOCK_CELLS} + 1 AS blocks"))
    sources = groups.join(sizes, "lang").select(
        "lang", "source", "total", "vocabulary", F.expr("explode(sequence(1, blocks)) AS block")
    )
    counts = kept.join(sizes, "lang").select(
        "lang", "source", "term", "n", F.expr("pmod(xxhash64(term), blocks) + 1 AS block")
    )
    sums = counts.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(
        _compare_sources, "lang string, source string, item string, value bigint"
    )
    pairs = sums.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    return pairs.withColumn("rank", F.row_number().over(order))


def _top_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each source that are more frequent there than in the language."""
    group = Window.partitionBy("lang", "source")
    cell = ["lang", "source", "n", "n_lang"]
    cells = kept.groupBy(*cell).agg(F.count(F.lit(1)).alias("terms")).join(groups, ["lang", "source"])
    cells = cells.withColumns({"p": _share("n", "total"), "q": _share("n_lang", "total_lang")}).filter("p > q")
    cells = cells.withColumn("value", F.expr("(p - q) * (p - q) DIV (p + q)"))
    ranked = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    ranked = ranked.withColumn("place", F.row_number().over(group.orderBy(F.desc("value")))).filter(F.col("place") <= top)
    ranked = ranked.withColumn("upto", F.sum("terms").over(group.orderBy(F.desc("value"))))
    chosen = cells.join(ranked.filter(F.col("upto") - F.col("terms") < top), ["lang", "source", "value"]).select(*cell, "value")
    order = group.orderBy(F.desc("value"), F.asc("term"))
    found = kept.join(chosen, cell).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return found.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def source_divergence(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    min_documents: int = 10,
    top: int = 10,
) -> DataFrame:
    """How each source departs from others: lang, source, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. A language's vocabulary is
    its terms in ``min_documents`` documents or more. Two shares p and q of a term, in billionths, differ by
    ``(p - q)^2 / (p + q)``, rounded down. Part ``pair`` has every other source of the language with the sum
    over the vocabulary; part ``term`` has the ``top`` terms that are more frequent in the source than in the
    language. Ranks start at 1 for the largest value; ties are in byte order of the item. Null texts,
    languages and sources count as empty ones. Sources without terms are compared too; a source that is
    alone in its language has no pairs. Repeated rows count each time.
    """
    checkpoint_dir(documents.sparkSession)
    columns = {"lang": lang_column, "source": source_column, "text": text_column}
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(name) for name, c in columns.items()))
    counts = texts.mapInPandas(_count_terms, "lang string, source string, term binary, n bigint, docs bigint")
    counts = counts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.checkpoint(eager=True)
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"))
    terms = terms.filter(F.col("docs") >= min_documents).drop("docs").checkpoint(eager=True)
    kept = counts.drop("docs").join(terms, ["lang", "term"]).checkpoint(eager=True)

    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("n_lang").alias("total_lang"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.na.fill(0, ["vocabulary", "total", "total_lang"]).checkpoint(eager=True)
    return _source_pairs(kept, groups).unionByName(_top_terms(kept, groups, top))
