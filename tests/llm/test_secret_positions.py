"""Positions of secrets in texts with very many of them, against a plain scan of the text."""

from __future__ import annotations

import hashlib
import random
import re
import time

from settlewatch.llm import secret_scan
from settlewatch.llm.secret_scan import find_secrets


def checksums(n: int) -> str:
    """A made-up list of files with their checksums."""
    return "\n".join(f"{hashlib.md5(str(i).encode()).hexdigest()}  file {i}" for i in range(n))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_spans_equal_a_plain_scan(spark):
    # Made-up keys in random order, some of them touching or overlapping each other.
    rng = random.Random(5)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    parts = [
        lambda: "".join(rng.choices(letters, k=rng.randint(16, 40))),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(20, 40))),
        lambda: "token = " + "".join(rng.choices(letters + ".=", k=rng.randint(3, 30))),
        lambda: "AKIA" + "".join(rng.choices("ABCDEFGH234567", k=rng.randint(10, 20))),
        lambda: rng.choice(["wörter 𝄞", "plain words", "my_", "/", "\n"]),
    ]
    joints = [" ", " ", "", "_", "."]
    texts = ["".join(rng.choice(parts)() + rng.choice(joints) for _ in range(n)) for n in (0, 1, 5, 40, 900)]
    rows = find_secrets(frame(spark, [*texts, None]), "doc_id", "text").orderBy("doc_id").collect()
    assert (rows[-1].patterns, rows[-1].entropic) == ([], [])
    seen = 0
    for text, row in zip(texts, rows):
        known = set()
        for kind, pattern in enumerate((secret_scan.ASSIGNED, secret_scan.ACCESS_KEY, secret_scan.HEX)):
            for m in re.finditer(pattern, text):
                if kind or len(m[2]) >= 6:
                    known.add((m.start(), kind, m.end(), m[0]))
        assert [tuple(s) for s in row.patterns] == sorted(known)
        free = [
            (m.start(), 3, m.end(), m[0])
            for m in re.finditer(secret_scan.CANDIDATE, text)
            if not any(a < m.end() and m.start() < b for a, _, b, _ in known)
        ]
        assert {tuple(s) for s in row.entropic} <= set(free)
        strong = {s for s in free if len(set(s[3][:20])) >= 16 and len(s[3]) >= 20}
        assert strong <= {tuple(s) for s in row.entropic}
        seen += len(strong)
    assert seen > 50


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(n: int) -> float:
        df = frame(spark, [checksums(n)])
        start = time.perf_counter()
        assert len(find_secrets(df).first().patterns) == n
        return time.perf_counter() - start

    seconds(2_000)
    assert seconds(32_000) < 16 * max(seconds(4_000), 0.5)
