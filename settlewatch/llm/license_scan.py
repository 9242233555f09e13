"""Find license notices in texts by MinHash bands over overlapping windows.

A text's shingles (runs of five words) are cut into blocks, and each pair of neighbouring blocks is a
window, so a notice that fits one block lies whole inside some window. Window and notice collide in
a band when their smallest hash under that band's function is the same, which happens with a
probability equal to their similarity. A notice fills at least a quarter of a window of its size class;
with BANDS functions, a notice of which four fifths are present is then missed less than once in
two thousand times. Short notices are looked up by their shingles, which misses none. Each window
retrieved is checked exactly: SHARE of the notice's shingles must be in it, and one that no other
notice has. Sentences, tags, links and titles that name a license are read around the words that
license names begin with.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .batches import flatten, hash_strings, map_texts, mix

WORD = re.compile(r"[^\W_]+")
SHINGLE = 5
SHARE = 0.8
BANDS = 36
LEAST_BLOCK = 8

#: Standard notices of common licenses.
NOTICES = {
    "All rights reserved": "All rights reserved.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ),
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "BSD-3-Clause": (
        "may be used to endorse or promote products derived from this software without specific prior written permission"
    ),
    "BSD-4-Clause": (
        "All advertising materials mentioning features or use of this software must display the following acknowledgement"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ),
    "LGPL header": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"
    ),
    "AGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation"
    ),
    "GPL-3.0 text": (
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses "
        "for most software and other practical works are designed to take away your freedom to share and change the works."
    ),
    "AGPL-3.0 text": (
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software."
    ),
    "LGPL-3.0 text": (
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
        "GNU General Public License, supplemented by the additional permissions listed below."
    ),
    "GPL-2.0 text": (
        "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free "
        "software--to make sure the software is free for all its users."
    ),
    "Apache-2.0 text": (
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 '
        "through 9 of this document."
    ),
    "CC0-1.0 text": (
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
        "(defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of "
        "authorship and/or a database (each, a \"Work\")."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

#: Names of licenses after lower-casing and without punctuation; a version may follow where one is given.
PUBLIC = r"general public licen[sc]e"
NAMES = {
    "MIT": r"(?:mit|expat)(?! 0\b)",
    "MIT-0": r"mit (?:0|no attribution)",
    "Apache": r"apache(?: software)?",
    "GPL": rf"(?:gnu )?(?:gpl|{PUBLIC})",
    "LGPL": rf"(?:gnu )?(?:lgpl|(?:lesser|library) (?:gpl|{PUBLIC}))",
    "AGPL": rf"(?:gnu )?(?:agpl|affero (?:gpl|{PUBLIC}))",
    "BSD-2-Clause": r"(?:bsd 2|(?:simplified|freebsd) bsd|2 clause bsd|two clause bsd)",
    "BSD-3-Clause": r"(?:bsd 3|(?:new|modified|revised) bsd|3 clause bsd|three clause bsd)",
    "BSD-4-Clause": r"(?:bsd 4|original bsd|4 clause bsd|four clause bsd)",
    "0BSD": r"(?:0bsd|zero clause bsd|bsd zero clause)",
    "BSD": r"bsd(?! [234]\b| zero)",
    "ISC": r"isc",
    "MPL": r"(?:mpl|mozilla public licen[sc]e)",
    "EPL": r"(?:epl|eclipse public licen[sc]e)",
    "EUPL": r"(?:eupl|european union public licen[sc]e)",
    "BSL-1.0": r"(?:bsl 1|boost software licen[sc]e)",
    "Zlib": r"zlib",
    "WTFPL": r"wtfpl",
    "Unlicense": r"unlicen[sc]e",
    "CC0": r"(?:cc0|cc zero|creative commons (?:cc0|zero)|publicdomain zero)",
}
ELEMENTS = {"NC": "nc|non ?commercial", "SA": "sa|share ?alike", "ND": "nd|no ?deriv(?:ative)?s?(?: works)?"}
COMMONS = r"(?:(?:cc|creative commons(?: cc)?) (?:by|attribution)|by)"
for _parts in ((), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")):
    NAMES["-".join(("CC-BY", *_parts))] = COMMONS + "".join(f" (?:{ELEMENTS[p]})" for p in _parts)
VERSIONS = {
    "Apache": "1.0 1.1 2.0", "GPL": "1.0 2.0 3.0", "LGPL": "2.0 2.1 3.0", "AGPL": "1.0 3.0", "MPL": "1.0 1.1 2.0",
    "EPL": "1.0 2.0", "EUPL": "1.0 1.1 1.2", "CC0": "1.0",
} | {name: "1.0 2.0 2.5 3.0 4.0" for name in NAMES if name.startswith("CC-")}
#: What stands between a name and its version.
TO_VERSION = (
    r"(?: (?:public )?licen[sc]e)?(?: (?:l|a)?gpl)?(?: as published by the free software foundation)?"
    r"(?: either)?(?: version| ver| v)? ?v?(\d)(?: (\d))?\b"
)
NAMED = {name: (re.compile(rf"{pattern}(?=v?\d| |$)"), re.compile(TO_VERSION)) for name, pattern in NAMES.items()}
#: Words of which each name has one among its first three, or just before it.
KEY_WORDS = (
    "mit expat apache gnu public gpl gplv1 gplv2 gplv3 lgpl lgplv2 lgplv3 agpl agplv3 bsd 0bsd isc mpl mplv2 epl eplv1 eplv2 "
    "eupl bsl boost zlib wtfpl unlicense unlicence cc cc0 creative publicdomain licenses"
).split()
FILLERS = (
    r"(?: (?:under|the|a|an|and|or|of|terms|conditions|provisions|identifier|is|either|both|licen[sc]es?|mit|apache|gpl|2|0"
    r"|(?:version |v ?)\d(?: \d)?))*"
)
#: What makes a name a notice: words before it, or the title words after it.
BEFORE = re.compile(
    r"\b(?:(?:re|sub)?licen[sc](?:ed?|es|ing)"
    r"|(?:released|(?:re)?distributed|available|provided|published|shared|offered)(?: \w+){0,3}? under"
    rf"|creativecommons org){FILLERS} $"
)
BEFORE_LICENSE = re.compile(
    rf"\b(?:under|governed by|covered by|subject to|(?:terms|conditions|provisions) of){FILLERS} $"
)
OF_VERSION = re.compile(r"(?:version |v ?)(\d)(?: (\d))? of (?:the )?$")
TITLE = re.compile(r"(?: version)?(?: \d+)* (?:january|february|june|november) \d{4}\b|.{0,12} international public licen[sc]e|.{0,12} universal\b")


def named_license(before: str, after: str) -> tuple[str, int] | None:
    """The license that ``after`` begins with, if it is named as one, and how many words before it belong to that."""
    found = [(m.end(), name) for name, (pattern, _) in NAMED.items() if (m := pattern.match(after))]
    if not found:
        return None
    end, name = max(found)
    lead = BEFORE.search(before)
    if not lead and re.match(r"(?:\S+ ){0,8}licen[sc]e\b", after):
        lead = BEFORE_LICENSE.search(before)
    if not lead and not (name in VERSIONS and TITLE.match(after, end)):
        return None
    if after.startswith("by ") and not before.endswith("org licenses "):
        return None
    version = NAMED[name][1].match(after, end) or OF_VERSION.search(before)
    if version:
        known = VERSIONS.get(name, "").split()
        name = next((f"{name}-{v}" for v in (f"{version[1]}.{version[2] or 0}", f"{version[1]}.0") if v in known), name)
    return name, len(lead[0].split()) if lead else 0


def _named(words: list[str], hashes: np.ndarray, offsets: np.ndarray):
    """Text, license and first word of each place that names a license."""
    keys = np.flatnonzero(np.isin(hashes, hash_strings(KEY_WORDS)))
    places = np.unique(keys[:, None] + np.arange(-2, 2))
    places = places[(places >= 0) & (places < len(words))]
    texts = np.searchsorted(offsets, places, side="right") - 1
    for place, text in zip(places.tolist(), texts.tolist(), strict=True):
        before = " ".join(words[max(offsets[text], place - 16) : place]) + " "
        found = named_license(before, " ".join(words[place : min(offsets[text + 1], place + 20)]))
        if found:
            yield text, found[0], int(place - found[1] - offsets[text])


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hash of the run of ``size`` words at each place."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mix(total)


class Notices:
    """The notices to look for: their shingles by size class, and their smallest hash in each band."""

    def __init__(self, texts: dict[str, str]):
        self.short: dict[int, dict[int, list[str]]] = {}
        self.long: dict[int, dict[str, np.ndarray]] = {}
        self.shingles: dict[str, tuple[int, np.ndarray]] = {}
        sizes: dict[int, list[np.ndarray]] = {}
        for name, text in texts.items():
            words = hash_strings(_words(text))
            size = min(SHINGLE, len(words))
            if not size:
                continue
            own = np.unique(shingles(words, size))
            self.shingles[name] = (size, own)
            sizes.setdefault(size, []).append(own)
            if size < SHINGLE or len(own) < LEAST_BLOCK // 2:
                for value in own.tolist():
                    self.short.setdefault(size, {}).setdefault(value, []).append(name)
            else:
                block = LEAST_BLOCK
                while block < len(words) - SHINGLE + 1:
                    block *= 2
                self.long.setdefault(block, {})[name] = np.array([banded(own, b).min() for b in range(BANDS)])
        #: Shingles that no other notice has, which tell it from similar ones.
        self.telling: dict[str, np.ndarray] = {}
        for name, (size, own) in self.shingles.items():
            values, counts = np.unique(np.concatenate(sizes[size]), return_counts=True)
            self.telling[name] = own[np.isin(own, values[counts == 1])]


def banded(values: np.ndarray, band: int) -> np.ndarray:
    """The hashes of one band's function."""
    factor = 2 * int(mix(np.array([band + 1], dtype=np.uint64))[0] >> np.uint64(2)) + 1
    mixed = (values ^ np.uint64(factor >> 7)) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(32))


def _retrieve(notices: Notices, words: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int, str]]:
    """Places to check: block size (0 for short notices), first place of the window, notice."""
    found: set[tuple[int, int, str]] = set()
    for size, table in notices.short.items():
        values = shingles(words, size)
        for place in np.flatnonzero(np.isin(values, np.fromiter(table, dtype=np.uint64))).tolist():
            found.update((0, place, name) for name in table[int(values[place])])
    values = shingles(words)
    if not notices.long or not len(values):
        return found
    edges = np.arange(0, len(values), LEAST_BLOCK)
    for band in range(BANDS):
        smallest, block = np.minimum.reduceat(banded(values, band), edges), LEAST_BLOCK
        while block <= max(notices.long):
            windows = np.minimum(smallest, np.append(smallest[1:], smallest[-1]))
            for name, minima in notices.long.get(block, {}).items():
                found.update((block, w * block, name) for w in np.flatnonzero(windows == minima[band]).tolist())
            smallest = np.minimum.reduceat(smallest, np.arange(0, len(smallest), 2))
            block *= 2
    return found


def scan_licenses(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: dict[str, str] | None = None,
) -> DataFrame:
    """One row per document: id, ``licenses`` (names in order) and ``found`` (name, first word, share).

    ``found`` has a notice's best window: the place of its first matching word and the share of the
    notice's shingles in it. A notice of fewer than five words must occur whole. Letter case and
    punctuation don't matter. Null and empty texts have none. By default the common licenses are looked
    for, by their texts and by name. ``notices`` replaces them; it maps names to texts and
    is sent to every task, so it should stay a list of notices, not a corpus.
    """
    texts = NOTICES if notices is None else notices
    kind = documents.schema[id_column].dataType.simpleString()

    def scan(part: pd.DataFrame) -> pd.DataFrame:
        known = Notices(texts)
        words, offsets = flatten([_words(t) for t in part["text"]])
        hashes = hash_strings(words)
        best: list[dict[str, tuple[float, int]]] = [{} for _ in range(len(part))]
        for block, place, name in _retrieve(known, hashes, offsets):
            size, own = known.shingles[name]
            reach = 2 * block if block else len(own)
            first = max(0, place - (0 if block else len(own)))
            last = min(place + reach + size - 1, len(hashes))
            texts_met = range(np.searchsorted(offsets, first, side="right") - 1, np.searchsorted(offsets, last))
            for text in texts_met:
                start, end = max(first, offsets[text]), min(last, offsets[text + 1])
                here = shingles(hashes[start:end], size)
                inside = np.isin(here, own)
                share = len(np.unique(here[inside])) / len(own)
                telling = known.telling[name]
                if share >= SHARE and (not len(telling) or np.isin(telling, here).any()):
                    at = int(start + np.argmax(inside) - offsets[text])
                    best[text][name] = max(best[text].get(name, (0.0, 0)), (share, -at))
        for text, name, at in _named(words, hashes, offsets) if notices is None else ():
            best[text][name] = max(best[text].get(name, (0.0, 0)), (1.0, -at))
        return pd.DataFrame(
            {
                "id": part["id"],
                "licenses": [sorted(b) for b in best],
                "found": [[{"name": n, "word": -at, "share": share} for n, (share, at) in sorted(b.items())] for b in best],
            }
        )

    source = documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    schema = f"id {kind}, licenses array<string>, found array<struct<name:string,word:int,share:double>>"
    return map_texts(source, "text", scan, schema).withColumnRenamed("id", id_column)
