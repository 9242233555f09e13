"""Text operators against brute force, round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pytest

from settlewatch.llm import line_runs, pieces, simhash
from settlewatch.llm.boosted_trees import score_quality
from settlewatch.llm.components import connected_components
from settlewatch.llm.license_scan import NOTICES, scan_licenses
from settlewatch.llm.revisits import resolve_revisits
from settlewatch.llm.secret_scan import find_secrets, span_text
from settlewatch.llm.winnowing import contamination

DOCS = "doc_id bigint, text string, id string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "se", "ti", "vo", "zü")]
ODD = [None, "", " ", "\n\n", "a", "é\u0000 🙂\tx", "▁▁ a▁", "x" * 3000, "w " * 4000]


def text(seed: int, words: int = 80, line: int = 20) -> str:
    picked = random.Random(seed).choices(WORDS, k=words)
    return "\n".join(" ".join(picked[i : i + line]) for i in range(0, words, line))


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def docs(spark, texts):
    """Rows with an extra column named like an internal one."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], DOCS)


def test_pieces_equal_the_library_without_dropout_and_restore_texts_with_it(spark, model):
    from sentencepiece import SentencePieceProcessor

    texts = [t for t in [*ODD, *map(text, range(20))] if t is not None]
    tables = pieces.piece_model(model)
    plain = [t for t in texts if pieces.BLANK not in t]
    found, offsets = pieces.encode_texts(tables, plain)
    expected = SentencePieceProcessor(model_proto=model).encode(plain)
    assert [found[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected
    frame = docs(spark, [None, *texts])
    one, same, other = (pieces.encode_pieces(frame, model, dropout=0.3, seed=s) for s in (1, 1, 2))
    rows = {r.doc_id: r for r in one.collect()}
    assert all(r.restored for r in rows.values())
    assert {i: r.pieces for i, r in rows.items()} == {r.doc_id: r.pieces for r in same.collect()}
    assert {i: r.pieces for i, r in rows.items()} != {r.doc_id: r.pieces for r in other.collect()}
    decoded = {r.doc_id: r.text for r in pieces.decode_texts(one, model).collect()}
    assert decoded == dict(enumerate(["", *texts]))


def test_dropout_is_drawn_for_each_occurrence_of_a_word(model):
    tables, word = pieces.piece_model(model), " international"

    def cuts(texts):
        found, offsets = pieces.encode_texts(tables, texts, dropout=0.3)
        seen = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            ends = np.cumsum([len(tables.piece_bytes[slice(*tables.piece_starts[p : p + 2])]) for p in found[a:b]])
            seen.append([tuple(ends[(ends > i) & (ends <= i + len(word))] - i) for i in range(0, ends[-1], len(word))])
        return seen

    inside, alone = cuts([word[1:] + word * 199])[0], cuts([f"{word[1:]} {i}" for i in range(200)])
    assert len(inside) == 200 and len(set(inside)) > 20
    assert len({c[0] for c in alone}) > 20
    assert cuts([word[1:] + word * 199])[0] == inside


def test_repeated_line_runs_are_dropped_after_their_first_copy(spark):
    passage, short = text(1, 60, 7), "all the same"
    texts = [f"{text(2)}\n{passage}", f"{short}\n{passage}\n\n{text(3)}", short, passage, f"{passage}\n{passage}", *ODD]
    rows = {r.doc_id: r for r in line_runs.drop_repeated_runs(docs(spark, texts)).collect()}
    assert rows[0].text == texts[0]
    assert rows[1].text.split("\n") == [short, *text(3).split("\n")]
    assert (rows[2].text, rows[3].text, rows[4].text) == (short, "", "")
    assert [rows[i].lines_dropped for i in range(5)] == [0, 9, 0, 9, 18]
    assert [rows[i].text for i in range(5, len(texts))] == ODD
    assert line_runs.drop_repeated_runs(docs(spark, [])).count() == 0


@pytest.mark.parametrize("size", [4096, 8])
def test_simhash_groups_equal_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", size)
    base = text(5, 300)
    texts = [*ODD, base, base, *(base + f" tail{i}" for i in range(60)), *map(text, range(80))]
    prints = [simhash.fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        near = [[j for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3] for a in prints]
        new = [min(group[j] for j in js) for js in near]
        if new == group:
            break
        group = new
    rows = simhash.near_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(41)}) == 1
    assert len({roots[i] for i in range(100, 130)}) == 1
    assert roots[0] != roots[100]


def test_contamination_equals_a_window_scan(spark):
    item, short = text(7, 25, 25), "only four words here"
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, item)], "item_id int, text string")
    part = " ".join(item.split()[3:15]).upper()
    rows = contamination(docs(spark, [f"{text(8)} {part.replace('Ü', 'ü')}. End", f"x {short}, y", text(9), *ODD]), bench)
    found = {r.doc_id: (r.n_hit, r["items"]) for r in rows.collect()}
    assert found[0] == (12, ["1", "4"])
    assert found[1] == (4, ["2"])
    assert all(v == (0, []) for k, v in found.items() if k > 1)
    assert contamination(docs(spark, [item]), bench.limit(0)).first().n_hit == 0


def test_quality_scores_held_out_documents(spark):
    texts = [re.sub(" ", "$$$ ", text(i)) if i % 3 == 0 else text(i) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    rows = score_quality(docs(spark, [*texts, *ODD]), labels).collect()
    assert len(rows) == 300 + len(ODD)
    assert all(r.predicted == (r.doc_id % 3 != 0) for r in rows if 200 <= r.doc_id < 300)
    assert {r.score for r in score_quality(docs(spark, ODD), labels.limit(0)).collect()} == {0.5}


def test_secret_spans(spark):
    # Credentials made up for this test.
    random_key = "q7Zx2LmP9vTbR4sKd8WnYc3H"
    texts = [f"é password: hunter42x {random_key} 123e4567-e89b-12d3-a456-426614174000", "token=abc " + "0f" * 12, *ODD]
    rows = {r.doc_id: r for r in find_secrets(docs(spark, texts)).select(
        "doc_id", span_text("patterns").alias("known"), span_text("entropic").alias("random")
    ).collect()}
    assert (rows[0].known, rows[0].random) == ("assign:2:21", "entropy:22:46")
    assert (rows[1].known, rows[1].random) == ("hex:10:34", "")
    assert all((r.known, r.random) == ("", "") for i, r in rows.items() if i > 1)


def test_random_keys_of_every_class_are_found_and_words_are_not(spark):
    # Keys made up for this test.
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    classes = [lower + digits, lower + upper + digits, "0123456789ABCDEF", digits, lower + upper, lower]
    draw, keys = random.Random(4), []
    for kind, size in [(k, n) for k in classes for n in (14, 17, 20, 24) if k != digits or n >= 20]:
        keys += [(kind, size, "".join(draw.choices(kind, k=size))) for _ in range(100)]
    plain = [
        "internationalization", "Donaudampfschifffahrtsgesellschaft", "getUserAccountSettings2", "max_retry_count_value",
        "state-of-the-art-solution", "INCOMPREHENSIBILITIES", "src/main/resources/Settings", "4111111111111111",
        "2024-01-15T101500Z", "anticonstitutionnellement", "----------------------", "xyxyxyxyxyxyxyxyxyxyxyxy1",
    ]
    rows = find_secrets(docs(spark, [*(f"see {k} here" for _, _, k in keys), *plain]).repartition(4)).collect()
    found = {r.doc_id: bool(r.patterns or r.entropic) for r in rows}
    assert [t for i, t in enumerate(plain, len(keys)) if found[i]] == []
    missed = {}
    for i, (kind, size, _) in enumerate(keys):
        missed[kind, size] = missed.get((kind, size), 0) + (not found[i])
    assert all(n <= (15 if kind == lower else 5) for (kind, _), n in missed.items()), missed


def test_licenses_are_found_in_long_texts(spark):
    notice = NOTICES["MIT text"].split()
    notice[7] = "changed"
    rows = scan_licenses(docs(spark, [f"{text(1, 3000)} {' '.join(notice)} {text(2, 900)}", "all rights", *ODD])).collect()
    found = {r.doc_id: r for r in rows}
    assert found[0].licenses == ["MIT text"] and found[0].found[0].word == 3000
    assert all(r.licenses == [] for i, r in found.items() if i)


def test_licenses_are_found_in_usual_wordings(spark):
    gnu = "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    expected = {
        "This project is licensed under the MIT License - see the file LICENSE": ["MIT"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0": ["CC-BY-SA-3.0"],
        "see https://creativecommons.org/licenses/by-nc-nd/4.0/": ["CC-BY-NC-ND-4.0"],
        "Dedicated to all, https://creativecommons.org/publicdomain/zero/1.0/": ["CC0-1.0"],
        "Licensed under the GNU General Public License, version 3": ["GPL-3.0"],
        "Licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "You may copy it under the terms of version 2 of the GNU General Public License": ["GPL-2.0"],
        "Released under GPLv3.": ["GPL-3.0"],
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991": ["GPL-2.0"],
        "Use of this source code is governed by a BSD-style license": ["BSD"],
        "It is distributed under the 3-clause BSD license.": ["BSD-3-Clause"],
        "License: BSD 2-Clause": ["BSD-2-Clause"],
        gnu.format("This program", "General Public License", 3): ["GPL header", "GPL-3.0"],
        gnu.format("This program", "Affero General Public License", 3): ["AGPL header", "AGPL-3.0"],
        gnu.format("This library", "Lesser General Public License", 3): ["LGPL header", "LGPL-3.0"],
        "The MIT campus and the Apache people, by two new general stores, were open to the public": [],
        "Hosting is provided by the Apache Software Foundation": [],
    }
    rows = scan_licenses(docs(spark, [f"{text(3)}\n{t}\n{text(4)}" for t in expected])).collect()
    assert {t: r.licenses for t, r in zip(expected, sorted(rows, key=lambda r: r.doc_id), strict=True)} == expected


def test_revisits_take_the_latest_earlier_response(spark):
    def record(name, kind, day, url="http://www.A.example/x/?b=2&utm_source=q&a=1#top", tag='"1"', status=200, **more):
        at = None if day is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        return (name, kind, url, at, status, {"ETag": tag, **more})

    rows = [
        record("r1", "response", 0, **{"Content-Length": "9", "Date": "old"}),
        record("r2", "response", 40, tag='"2"'),
        record("v0", "revisit", 0),
        record("v1", "revisit", 20, "https://a.example/x?a=1&b=2", 'W/"1"', 304, **{"Content-Length": "0", "Date": "new"}),
        record("v2", "revisit", 41),
        record("v3", "revisit", None),
        record("v4", "revisit", 50, None),
    ]
    schema = "record_id string, record_type string, url string, captured_at timestamp, status int, headers map<string,string>"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in found.items()} == {
        "v0": ("no response", None), "v1": ("resolved", "r1"), "v2": ("changed", None),
        "v3": ("no response", None), "v4": ("no response", None),
    }
    assert found["v1"].headers == {"etag": 'W/"1"', "content-length": "9", "date": "new"}
