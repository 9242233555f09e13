"""Resolve WARC revisit records of unmodified pages to the response that they stand for.

A server that answers "not modified" sends no page. The record is joined to the latest earlier full
response of the same canonical URL, provided that the validators agree, and its headers are merged
into the stored ones as a cache would do it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Headers that describe the stored body; a "not modified" answer doesn't change them.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
#: Query parameters that name a visit, not a page.
TRACKING = "utm_[a-z]+|gclid|fbclid|ref|sessionid|phpsessid"
SPAN_SECONDS = 7 * 86_400
#: What tells records apart.
RECORD = ("record_id", "url", "captured_at")


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Scheme, ``www.``, default port, fragment, tracking parameters and trailing slashes go; host
    letters become lower case and parameters are sorted.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, "^www[0-9]*[.]", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[^/?]*//[^/?]*)?([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(bare, r"[?](.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~F.lower(p).rlike(f"^({TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _headers(headers: Column) -> Column:
    """Headers under lower-case names; of names that differ in case only, the first counts."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))

    def value(name: Column) -> Column:
        return F.get(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name), F.lit(0))["value"]

    return F.coalesce(F.map_from_arrays(names, F.transform(names, value)), F.create_map().cast("map<string,string>"))


def merged_headers(stored: Column, answer: Column) -> Column:
    """``stored`` headers updated by those of a "not modified" answer, except the ones about the body."""
    news = F.map_filter(answer, lambda name, _: ~name.isin(*BODY_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(news, name)), news)


def _agree(old: Column, new: Column) -> Column:
    """Entity tags decide if both records have one, compared weakly; else modification dates do."""
    tags = F.regexp_replace(old["etag"], "^W/", "") == F.regexp_replace(new["etag"], "^W/", "")
    return F.coalesce(tags, old["modified"] == new["modified"], F.lit(False))


def resolve_revisits(records: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row per revisit record: the response that it stands for and the merged headers.

    Records with the same id, url and time are copies, as when a file was loaded twice, and count as one.
    ``records`` has ``record_id``, ``record_type`` ('response' or 'revisit'), ``url``,
    ``captured_at`` (timestamp), ``status`` and ``headers`` (map from header name to value); other
    columns are ignored. The result has record_id, url, captured_at, ``outcome``, ``response_id`` and
    ``headers``. ``outcome`` is 'resolved', 'changed' (the latest earlier response has other
    validators or none) or 'no response' (none with status 200 is earlier, or url or time is null).
    Only resolved rows have a response_id, whose record holds the body; the others keep their own
    headers. A response captured at the same time isn't earlier; of responses with one time the
    largest record_id counts.

    Captures are dealt by page and time span, so that a page captured very often is spread over
    many tasks; the last response of each span is carried on over one small row per span.
    """
    checkpoint_dir(records.sparkSession)
    own = _headers(F.col("headers"))
    validators = (F.try_element_at(own, F.lit(n)) for n in ("etag", "last-modified"))
    slim = records.select(
        "record_id", "record_type", "url", "captured_at", "status", canonical_url(F.col("url")).alias("page"),
        F.unix_micros("captured_at").alias("at"), *(v.alias(n) for v, n in zip(validators, ("etag", "modified"), strict=True)),
    ).withColumn("span", F.floor(F.col("at") / (span_seconds * 1_000_000)))
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    slim = slim.withColumn("response", F.when(full, F.struct("at", "record_id", "etag", "modified")))
    slim = slim.dropDuplicates([*RECORD, "record_type"]).checkpoint(eager=True)
    known = slim.filter("page IS NOT NULL AND at IS NOT NULL")

    spans = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy("page", "span").agg(F.max("response").alias("last"))
    carried = carried.select("page", "span", F.max("last").over(spans).alias("carried")).checkpoint(eager=True)
    before = Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    matched = known.withColumn("within", F.max("response").over(before)).filter("record_type = 'revisit'")
    matched = matched.join(carried, ["page", "span"], "left").withColumn("match", F.coalesce("within", "carried"))
    outcome = F.when(F.col("match").isNull(), "no response").when(
        _agree(F.col("match"), F.struct("etag", "modified")), "resolved"
    )
    resolved = F.when(F.col("outcome") == "resolved", F.col("match.record_id"))
    matched = (
        matched.withColumn("outcome", F.coalesce(outcome, F.lit("changed")))
        .select(*(F.col(c).alias(f"of_{c}") for c in RECORD), "outcome", resolved.alias("response_id"))
        .checkpoint(eager=True)
    )
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in RECORD]
    stored = records.filter(full).select(F.col("record_id").alias("response_id"), own.alias("stored"))
    return (
        records.filter("record_type = 'revisit'")
        .select(*RECORD, own.alias("answer"))
        .dropDuplicates([*RECORD])
        .join(matched, same, "left")
        .join(stored.dropDuplicates(["response_id"]), "response_id", "left")
        .select(
            *RECORD, F.coalesce("outcome", F.lit("no response")).alias("outcome"), "response_id",
            F.coalesce(merged_headers(F.col("stored"), F.col("answer")), "answer").alias("headers"),
        )
    )
