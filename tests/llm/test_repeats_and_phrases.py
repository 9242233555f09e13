"""Operators on repeated text and on vocabulary against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from settlewatch.llm import collocations, divergence, jobs, repeated_bytes, shards
from settlewatch.llm.line_runs import drop_repeated_runs


@pytest.fixture(params=[None, 2000])
def shard_bytes(request, monkeypatch):
    """One shard for all texts, and very small ones."""
    if request.param:
        for module in (repeated_bytes, collocations):
            monkeypatch.setattr(module, "deal", lambda texts, **kw: shards.deal(texts, request.param, **kw))
    return request.param


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# Runs of whole lines


def shortest_runs(lines, least):
    """Runs with ``least`` words that begin or end at a line, as (start, end)."""
    sizes, found = [len(s.split()) for s in lines], set()
    for i in range(len(lines)):
        found |= {(i, j) for j in range(i + 1, len(lines) + 1) if sum(sizes[i:j]) >= least > sum(sizes[i : j - 1])}
        found |= {(j, i + 1) for j in range(i + 1) if sum(sizes[j : i + 1]) >= least > sum(sizes[j + 1 : i + 1])}
    return sorted(found)


def without_copies(rows, least=50):
    texts = {i: [s.strip() for s in t.split("\n") if s.strip()] for i, t in sorted(rows)}
    places = defaultdict(list)
    for i, lines in texts.items():
        for start, end in shortest_runs(lines, least):
            places[tuple(lines[start:end])].append((i, start, end))
    original, inner, copy = (defaultdict(set) for _ in range(3))
    for (first, *span), *later in places.values():
        for i, start, end in later:
            original[first].update(range(*span))
            (inner if i == first else copy)[i].update(range(start, end))
    return {i: [s for k, s in enumerate(t) if k not in copy[i] and (k not in inner[i] or k in original[i])] for i, t in texts.items()}


def test_line_runs_equal_brute_force_and_keep_refrains_whole(spark):
    pick = random.Random(3)
    line = lambda: " ".join(pick.choices("abcdefgh", k=pick.randint(1, 12)))
    passages, common = [[line() for _ in range(pick.randint(8, 20))] for _ in range(5)], [line() for _ in range(12)]
    verse = ["a b c d e", "f g h i j"]
    rows = [(0, "\n".join(["one two three four five"] * 20)), (1, "\n".join(["one two three four five"] * 12))]
    rows += [(2, "\n".join(verse * 10)), (3, "\n".join(verse[1:] + verse * 6))]
    for i in range(4, 60):
        parts = [pick.choice([pick.choice(passages), pick.choices(common, k=20), [line(), "", line()]]) for _ in range(pick.randint(0, 4))]
        rows.append((i, "\n".join(s for p in parts for s in p)))
    found = drop_repeated_runs(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = {r.doc_id: [s.strip() for s in r.text.split("\n") if s.strip()] for r in found}
    assert left == without_copies(rows)
    whole = "\n".join(left[0] + left[2])
    for run in ("\n".join(["one two three four five"] * 10), "\n".join(verse * 5), "\n".join((verse * 6)[1:11])):
        assert run in whole


def test_line_runs_keep_columns_with_clashing_names(spark):
    schema = "doc_id bigint, text string, doc string, start string, lines_dropped string, row string"
    rows = [(1, "w " * 60, "a", "b", "c", "d"), (2, "w " * 60, "e", "f", "g", "h"), (3, None, None, None, None, None)]
    found = {r.doc_id: r for r in drop_repeated_runs(spark.createDataFrame(rows, schema)).collect()}
    assert [tuple(found[i])[2:] for i in (1, 2, 3)] == [("a", "b", 0, "d"), ("e", "f", 1, "h"), (None, None, 0, None)]


# Repeated bytes


def kept_bytes(rows, length=50):
    first = {}
    for i, text in sorted(rows):
        for p in range(len(text) - length + 1):
            first.setdefault(text[p : p + length], i)
    left = []
    for i, text in rows:
        gone = {k for p in range(len(text) - length + 1) if first[text[p : p + length]] < i for k in range(p, p + length)}
        left.append((i, bytes(b for k, b in enumerate(text) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone)))
    return sorted(left)


@pytest.mark.parametrize("hot", [20_000, 3])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, shard_bytes, hot):
    monkeypatch.setattr(repeated_bytes, "HOT", hot)
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdeé ", k=pick.randint(2, 8))) for _ in range(40)]
    base = [" ".join(pick.choices(words, k=60)) for _ in range(12)]
    texts = ["", "x" * 500, "x" * 49, "x" * 50, "ab" * 300, "x" * 200 + "ab" * 50]
    for _ in range(120):
        part = lambda: pick.choice(base)[pick.randint(0, 80) :][: pick.randint(20, 200)] + " ".join(pick.choices(words, k=pick.randint(0, 9)))
        texts.append("".join(part() for _ in range(pick.randint(0, 5))))
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts + texts[10:20])]
    rows += [rows[30], (rows[31][0], rows[32][1])]
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    spans = [(r.doc_id, bytes(r.kept), sum(r.ends) - sum(r.starts), len(r.starts)) for r in found]
    assert sorted(spans) == kept_bytes([(i, t.encode()) for i, t in rows])


def test_repeated_bytes_of_null_ids_and_texts(spark):
    frame = spark.createDataFrame([(None, "y" * 60), (None, "y" * 60), (7, "y" * 70), (8, None)], "doc_id bigint, text string")
    found = repeated_bytes.remove_repeated_bytes(frame).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found) == [(0, 0), (0, 0), (7, 70), (8, 0)]
    assert repeated_bytes.remove_repeated_bytes(frame.limit(0)).count() == 0


def test_removed_repeats_job(spark, scratch_dir):
    passage = "the same sixty bytes of text stand in both of these documents"
    rows = [(1, f"one {passage}"), (2, f"{passage} é two"), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.removed_repeats(spark, scratch_dir).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (len(rows[0][1]), 0, 0, digest(rows[0][1]))
    assert found[2] == (len(passage) + 7, len(passage), 1, digest(" é two"))
    assert found[3] == (0, 0, 0, digest(""))


# Collocations


def best_phrases(rows, least=30, top=2000):
    counts, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = lambda p: {p[i : i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}
        gone = {q for p, a in frequent.items() for q in inner(p) if 100 * a >= 80 * f[q]}
        scored = []
        for p in frequent.keys() - gone:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_brute_force(spark, shard_bytes, top):
    pick = random.Random(3)
    words = ["a", "The", "the", "Zü", "b-c", "né", "x", "yy", "q"]
    rows = [(None, "en"), ("", None), ("...\n", None)]
    for _ in range(400):
        picked = pick.choices(words, weights=[9, 5, 5, 3, 2, 2, 1, 1, 1], k=pick.randint(0, 60))
        text = "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in picked)
        rows.append((text + " new york city" * (pick.random() < 0.3), pick.choice(["en", "de", None])))
    frame = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.collocations(frame, top=top).collect())) == best_phrases(rows, top=top)
    assert collocations.collocations(frame.limit(0)).count() == 0


# Divergence of sources


def divergences(rows, least=10, top=10):
    counts, documents, found = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = re.findall("[a-z\x80-\U0010ffff]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, held in documents.items():
        kept = [t for t in held if held[t] >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        own = {source: shares(c) for (l, source), c in counts.items() if l == lang}
        overall = shares(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            typical = [(-apart(p[t], overall[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > overall[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                found += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("cells", [250_000, 100])
def test_divergence_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    pick = random.Random(3)
    words = ["".join(pick.choices("abcéZü", k=pick.randint(1, 3))) for _ in range(150)]
    rows = [(None, "en", "a"), ("", None, None), ("...\n", None, "x"), ("one", None, "y"), ("b", "zz", "alone")]
    for _ in range(600):
        source = pick.choice("abcd")
        weights = [1 / (j + 1 + ord(source) % 3 * 5 * (j % 4)) for j in range(150)]
        rows.append((" ".join(pick.choices(words, weights=weights, k=pick.randint(0, 60))), pick.choice(["en", "de"]), source))
    frame = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, divergence.source_divergence(frame).collect())) == divergences(rows)
    assert divergence.source_divergence(frame.limit(0)).count() == 0


def test_only_repeated_text_is_sorted(monkeypatch):
    """Two made-up segments of one anchor that share a passage: the text around it takes no part in the sort."""
    made_up = np.random.default_rng(7)
    shared, *rest = (made_up.integers(97, 123, n, dtype=np.uint8).tobytes() for n in (80, 2000, 2000, 2000, 2000))
    texts = [rest[0] + shared + rest[1], rest[2] + shared + rest[3]]
    table = pa.table({
        "shard": [0, 1],
        "hashes": [[11], [12]],
        "sizes": [[len(t) - 49] for t in texts],
        "first": [[1], [2]],
        "last": [[1], [2]],
        "text": texts,
    })
    sorted_sizes = []

    def spy(symbols, length, order=repeated_bytes.suffix_order):
        sorted_sizes.append(len(symbols))
        return order(symbols, length)

    monkeypatch.setattr(repeated_bytes, "suffix_order", spy)
    found = repeated_bytes._find_repeats(table, 50).to_pylist()
    assert found == [{"shard": 1, "hashes": [12], "skip": [2000], "sizes": [31], "first": [1]}]
    assert sorted_sizes == [2 * (len(shared) + 1)]


def test_terms_are_counted_in_little_memory():
    """Eight million characters of made-up words take a small part of what all their words would as objects."""
    made_up = random.Random(5)
    words = ["".join(made_up.choices("abcdefghij", k=5)) for _ in range(2000)]
    texts = [" ".join(made_up.choices(words, k=2000)) for _ in range(650)]
    batch = pd.DataFrame({"lang": "en", "source": "web", "text": texts})
    tracemalloc.start()
    (counts,) = divergence._count_terms(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts["n"].sum() == 2000 * 650
    assert peak < 40_000_000


def test_stripes_travel_in_few_rows():
    """Made-up text: a shard sends one row to each task that merges, however many phrases it holds."""
    made_up = random.Random(6)
    text = " ".join(made_up.choices("abcdefgh", k=20_000)).encode()
    words = collocations.Words("en", [text])
    packed = words.stripes(np.append(words.keys, words.pair_keys), 4)
    assert len(packed) == 4
    merged = collocations._merge(packed, 1)
    counts = dict(zip(merged["phrase"].to_pylist(), merged["a"].to_pylist(), strict=True))
    assert len(counts) == 8 + 64 + 512 + len(set(zip(*(text.split()[i:] for i in range(4)), strict=False))) + 1
    assert sum(n for phrase, n in counts.items() if phrase.count(b" ") == 3) == 20_000 - 3
