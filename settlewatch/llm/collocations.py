"""Mine phrases whose words occur together more often than apart, from stripes of next words.

A stripe belongs to a prefix of up to three words and counts the words that follow it. Stripes of one
prefix merge word by word, so a very common prefix is dealt over many tasks. A shard packs all entries
for one task into one row, as it has far more of them than documents. Merged stripes hold all
that scoring needs: the extensions of a prefix, how often the prefix itself occurs (its entry in the
stripe one word shorter), and the most frequent longer phrase around each phrase.

A frequent phrase has frequent parts only. Shards of text first learn which words and word pairs are
frequent in their language (see ``shards``), and fill stripes for phrases made of these alone.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import hash_strings, mix
from .shards import REPORT, as_bytes, common_keys, deal, grouped, joined_bytes, listed, report

TOKEN = re.compile(rb"[^\x20\x09.,;:!?\x0A-\x0D]+|[.,;:!?\x0A-\x0D]+")
BREAKS = b".,;:!?\n\x0b\x0c\r"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LONGEST = 4
#: Entries of stripes: each phrase is a prefix and its next word, and stands on a line of its own.
STRIPES = "bucket bigint, counts array<bigint>, phrases binary, lang string"


class Words:
    """The words of one language in a shard: ``codes`` in text order, -1 where a piece of text ends."""

    def __init__(self, lang: str, texts: list[bytes]):
        tokens = np.array([b"\n", *TOKEN.findall(b"\n".join(texts).lower())], dtype=object)
        codes, unique = pd.factorize(tokens)
        is_word = np.array([word[0] not in BREAKS for word in unique])
        place = np.where(is_word, np.cumsum(is_word) - 1, -1)
        self.lang, self.codes, self.unique = lang, place[codes], pa.array(unique[is_word], pa.binary())
        self.counts = np.bincount(self.codes[self.codes >= 0], minlength=len(self.unique))
        salt = hash_strings([lang])[0]
        self.keys = mix(hash_strings(list(unique[is_word])) + salt)
        self.starts = np.flatnonzero((self.codes[:-1] >= 0) & (self.codes[1:] >= 0))
        pairs = self.codes[self.starts] * len(self.unique) + self.codes[self.starts + 1]
        pairs, self.pair, self.pair_counts = np.unique(pairs, return_inverse=True, return_counts=True)
        first, second = np.divmod(pairs, max(1, len(self.unique)))
        self.pair_keys = mix(self.keys[first] * FACTOR + self.keys[second])

    def stripes(self, common: np.ndarray, buckets: int) -> pa.Table:
        """Counts of next words after each prefix, for phrases of words and pairs in ``common``.

        The empty prefix also has an entry without a word, which counts all other words.
        """
        known = np.isin(self.keys, common)
        joined = np.zeros(len(self.codes), dtype=bool)
        joined[self.starts] = np.isin(self.pair_keys, common)[self.pair]
        phrases, hashes = [self.unique.filter(pa.array(known)), pa.array([b""], pa.binary())], [self.keys[known], [np.uint64(0)]]
        counts = [self.counts[known], [self.counts[~known].sum()]]
        at, phrase, names, keys = np.flatnonzero(self.codes >= 0), self.codes, self.unique, self.keys
        for size in range(2, LONGEST + 1):
            at = at[at + size <= len(self.codes)]
            at = at[joined[at + size - 2]]
            if size > 2:
                at = at[joined[at]]
            pairs = phrase[at] * len(self.unique) + self.codes[at + size - 1]
            pairs, own, count = np.unique(pairs, return_inverse=True, return_counts=True)
            before, last = np.divmod(pairs, max(1, len(self.unique)))
            names = pc.binary_join_element_wise(names.take(pa.array(before)), self.unique.take(pa.array(last)), b" ")
            keys = mix(keys[before] * FACTOR + self.keys[last])
            phrases.append(names)
            hashes.append(keys)
            counts.append(count)
            phrase = np.zeros(len(self.codes), dtype=np.int64)
            phrase[at] = own
        bucket = (np.concatenate(hashes) % np.uint64(buckets)).astype(np.int64)
        counts = np.concatenate(counts).astype(np.int64)
        packed = grouped("bucket", bucket, {"counts": counts, "place": np.arange(len(counts))})
        place = packed["place"].combine_chunks()
        lines = pa.ListArray.from_arrays(place.offsets, pa.concat_arrays(phrases).take(place.values))
        packed = packed.drop_columns("place").append_column("phrases", pc.binary_join(lines, b"\n"))
        return packed.append_column("lang", pa.repeat(self.lang, len(packed)))


def _languages(table: pa.Table) -> list[Words]:
    """The words of a shard by language."""
    data, offsets = joined_bytes(table, "text")
    data, texts = data.tobytes(), {}
    for lang, start, stop in zip(table["lang"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        texts.setdefault(lang, []).append(data[start:stop])
    return [Words(lang, texts[lang]) for lang in sorted(texts)]


def _report(key: tuple, table: pa.Table, buckets: int) -> pa.Table:
    found = _languages(table)
    keys = np.concatenate([k for words in found for k in (words.keys, words.pair_keys)])
    counts = np.concatenate([c for words in found for c in (words.counts, words.pair_counts)])
    return report(key[0].as_py(), buckets, keys, counts)


def _stripes(table: pa.Table, known: pa.Table, buckets: int) -> pa.Table:
    common = listed(known, "keys").view(np.uint64)
    return pa.concat_tables([words.stripes(common, buckets) for words in _languages(table)])


def _merge(table: pa.Table, min_count: int) -> pa.Table:
    """Sums of equal entries of one language; phrases of several words stay if they reach ``min_count``."""
    phrases = pc.list_flatten(pc.split_pattern(table["phrases"], b"\n"))
    entries = pa.table({"phrase": phrases, "count": listed(table, "counts")})
    merged = entries.group_by("phrase").aggregate([("count", "sum")])
    frequent = pc.greater_equal(merged["count_sum"], min_count)
    merged = merged.filter(pc.or_(frequent, pc.invert(pc.match_substring(merged["phrase"], b" "))))
    lang = pa.repeat(table["lang"][0], len(merged))
    return pa.table({"lang": lang, "phrase": merged["phrase"], "a": merged["count_sum"]})


def _words(phrase: str, first: int, count: str) -> str:
    """SQL for ``count`` words of a phrase from place ``first``."""
    return f"array_join(slice(split({phrase}, ' '), {first}, {count}), ' ')"


def _scored(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut: ``l``, ``r`` and ``score``."""
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("n_part"))
    cuts = phrases.filter("size > 1").select("lang", "phrase", "size", "a", F.expr("explode(sequence(1, size - 1)) AS k"))
    cuts = cuts.withColumns({"head": F.expr(_words("phrase", 1, "k")), "tail": F.expr(_words("phrase", "k + 1", "size"))})
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "n_part": name}), ["lang", side])
    score = F.expr("CAST(2000000 AS decimal(10)) * a DIV (CAST(l AS decimal(20)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    min_count: int = 30,
    subsumed_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends; phrases are two to four
    neighbouring words of a piece that occur ``min_count`` times or more (``a``). Cut in two, a phrase scores
    ``2000000 * a / (l + r)``, rounded down, where its parts occur ``l`` and ``r`` times; the lowest-scoring
    cut counts. A phrase goes when a longer one around it occurs ``subsumed_percent`` as often. ``n`` is the
    number of words of the language. Ties in score go to the larger ``a``, then to the phrase in byte order.
    A null language counts as ``und``; null and empty texts have no words. Repeated rows count each time.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), as_bytes(text_column))
    dealt, shards = deal(texts, alike="lang")
    reports = dealt.groupBy("shard").applyInArrow(lambda key, table: _report(key, table, shards), REPORT)
    known = common_keys(reports, min_count).drop("totals")
    stripes = dealt.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(
        lambda table, common: _stripes(table, common, shards), STRIPES
    )
    merged = stripes.groupBy("lang", "bucket").applyInArrow(
        lambda table: _merge(table, min_count), "lang string, phrase binary, a bigint"
    )
    merged = merged.withColumn("phrase", F.col("phrase").cast("string")).checkpoint(eager=True)

    totals = merged.filter("NOT contains(phrase, ' ')").groupBy("lang").agg(F.sum("a").alias("n"))
    phrases = merged.filter(f"a >= {min_count} AND phrase <> ''")
    phrases = phrases.withColumn("size", F.size(F.split("phrase", " ")))
    around = phrases.filter("size > 2").select(
        "lang", F.explode(F.array(*(F.expr(_words("phrase", first, "size - 1")) for first in (1, 2)))).alias("phrase"), "a"
    )
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = _scored(phrases).join(around, ["lang", "phrase"], "left")
    kept = kept.filter(f"longer IS NULL OR 100 * CAST(longer AS decimal(20)) < {subsumed_percent} * CAST(a AS decimal(20))")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first ranking deals a language over several tasks, so that the second one sorts few rows.
    for parts in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        ranked = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
        kept = kept.withColumn("rank", ranked).filter(F.col("rank") <= top)
    return kept.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score")
    )
