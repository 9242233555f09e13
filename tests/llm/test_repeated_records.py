"""Revisits and benchmark passages against plain searches, on random rows that are partly stored twice."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

from settlewatch.llm import jobs
from settlewatch.llm.revisits import resolve_revisits
from settlewatch.llm.winnowing import contamination

RECORDS = "record_id string, record_type string, url string, captured_at timestamp, status int, headers map<string,string>"


def test_revisits_stored_twice_count_once(spark):
    # Made-up captures of a few pages over two months, with ties in time.
    rng, rows = random.Random(3), []
    for i in range(400):
        kind = rng.choice(["response", "revisit", "revisit"])
        url = rng.choice([*(f"http://a.example/{n}" for n in range(5)), None])
        at = rng.choice([None, *(dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in range(60))])
        tag = {"ETag": rng.choice("xy")} if rng.random() < 0.9 else {}
        rows.append((f"r{i:03}", kind, url, at, rng.choice([200, 200, 404]) if kind == "response" else 304, tag))
    rows.append((None, "revisit", "http://a.example/1", dt.datetime(2024, 3, 9), 304, {"ETag": "x"}))

    def answer(url, at, headers) -> tuple:
        earlier = [r for r in rows if r[1] == "response" and r[4] == 200 and url and at and r[2] == url and r[3] and r[3] < at]
        if not earlier:
            return "no response", None
        last = max(earlier, key=lambda r: (r[3], r[0]))
        agree = "ETag" in headers and last[5].get("ETag") == headers["ETag"]
        return ("resolved", last[0]) if agree else ("changed", None)

    expected = sorted((str(r[0]), *map(str, answer(r[2], r[3], r[5]))) for r in rows if r[1] == "revisit")
    for stored in (rows, rows + rows[::2] + rows[:50]):
        found = resolve_revisits(spark.createDataFrame(stored, RECORDS)).collect()
        assert sorted((str(r.record_id), r.outcome, str(r.response_id)) for r in found) == expected
    assert len({e[1] for e in expected}) == 3
    assert resolve_revisits(spark.createDataFrame([], RECORDS)).count() == 0


def word_list(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits(text: str | None, items: list[tuple]) -> tuple:
    """Words of ``text``, how many lie in a window of an item, and the items that have such windows."""
    words, covered, found = word_list(text), set(), set()
    for item, passage in items:
        own = word_list(passage)
        span = min(10, len(own))
        windows = {tuple(own[i : i + span]) for i in range(len(own) - span + 1)} if own else set()
        for i in range(len(words) - span + 1):
            if tuple(words[i : i + span]) in windows:
                covered.update(range(i, i + span))
                found.add(str(item))
    return len(words), len(covered), sorted(found)


def test_benchmark_passages_equal_a_plain_search(spark, tmp_path):
    # Few different words, so that windows also meet by chance.
    rng = random.Random(8)
    some = lambda n: " ".join(rng.choices(["ÄB", "a", "B", "c1", "ß", "d."], k=n))
    items = [(f"i{n}", some(rng.choice([1, 4, 9, 10, 11, 60, 3000]))) for n in range(12)]
    items += [("twice", some(30)), ("none", "..."), ("null", None)]
    items += [items[3], items[-3], ("again", items[5][1])]
    texts = [some(rng.randint(0, 60)) for _ in range(40)] + [None, "", " .. "]
    texts += [some(9) + " " + t[5 : rng.randint(30, 300)] for _, t in items if t]
    documents = [(n, t) for n, t in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    longer = [i for i in items if len(word_list(i[1])) >= 9]
    for bench in (items, longer):
        frames = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(bench, "item_id string, text string")
        rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(*frames).collect()}
        assert rows == {n: hits(t, bench) for n, t in documents}
    for row in jobs.benchmark_contamination(spark, str(tmp_path)).collect():
        n_words, n_hit, found = hits(texts[row.doc_id], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (n_words, n_hit, len(found), digest)
        assert row.contaminated == (n_hit > 0)
