"""Find secrets in texts with built-in column functions: known patterns and windows of high entropy.

Positions come from splitting a text at a pattern: the lengths of the pieces between matches and of
the matches themselves add up to where each match stands, in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Windows in characters; a candidate is measured by the longest that fits.
WINDOWS = (20, 16, 12)
#: Neighbouring letters that words hardly ever have, and random strings soon do.
_UNUSUAL = (
    "j[bcdfghjklmnpqrstvwxz]|q[a-tv-z]|v[bcdfghjkmpqtwxz]|[bcdfghjkmpqtvwxz]x|[bfghjkmpqtvwxz]q|[bcfghkmpqvwxz]j"
    "|[wx][gjkqvxz]|z[jqx]|[bcdfghjklmnpqrstvwxz]{7}|[aeiou]{5}"
)
_TOKEN = "[A-Za-z0-9+/_-]"
_PIECE = "(?:[0-9]{0,8}+(?:[a-z]?(?:[A-Z]{0,4}+[a-z]{2,}+)++[A-Z]{0,4}+|[A-Z]++|[a-z])?+[0-9]{0,8}+)"
#: Ordinary words and names made of them, such as camelCase, snake_case and paths, with numbers at their ends.
WORDS = rf"(?!{_TOKEN}*(?:{_UNUSUAL}|{_UNUSUAL.upper()}))(?:{_PIECE}[+/_-]++)*+{_PIECE}(?!{_TOKEN})"
CANDIDATE = rf"(?<!{_TOKEN})(?={_TOKEN}{{{WINDOWS[-1]}}})(?!{WORDS}){_TOKEN}+"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
#: Character classes with the entropy, in bits per character, that 999 of 1,000 random strings of the class
#: reach in each of WINDOWS.
ENTROPY_LIMITS = (
    ("^[0-9]+$", (2.32, 2.11, 1.78)),
    ("^[0-9a-fA-F]+$", (2.71, 2.48, 2.13)),
    ("^(?:[a-z]+|[A-Z]+)$", (3.05, 2.77, 2.45)),
    ("^(?:[0-9a-z_/+-]+|[0-9A-Z_/+-]+)$", (3.25, 2.95, 2.58)),
    ("^.+$", (3.38, 3.12, 2.75)),
)
#: Well-known harmless strings: UUIDs, numbers as long as those of cards, phones and clocks, dates and versions, file
#: paths, and keys of documentation.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^[0-9]{1,19}$",
    "^[0-9]+([-_/][0-9]+)+(T[0-9]+Z?)?$",
    "^/?([a-z0-9_-]{1,16}/)+[a-z0-9_-]{0,16}$",
    "(?i)example|placeholder|your[_-]?(key|token)",
)


SPANS = "array<struct<start:int,kind:int,end:int,match:string>>"
#: Items scanned in one piece, and a position beyond any text.
BLOCK = 256
FAR = 2**31 - 1


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(values: Column, merge, zero: int) -> Column:
    """For each item of an array of numbers, all items before it merged into one, starting from ``zero``.

    Results are gathered in blocks: an array that grows item by item is copied at each step, which in texts
    with many thousand matches would take time by the square of their number.
    """

    def scan(items: Column, first: Column) -> Column:
        begin = F.struct(first.alias("at"), F.array().cast("array<int>").alias("seen"))

        def step(state: Column, item: Column) -> Column:
            seen = F.concat(state["seen"], F.array(state["at"]))
            return F.struct(merge(state["at"], item).alias("at"), seen.alias("seen"))

        return F.aggregate(items, begin, step, lambda state: state["seen"])

    def scan_blocks(blocks: Column) -> Column:
        merged = F.transform(blocks, lambda block: F.aggregate(block, F.lit(zero), merge))
        return F.flatten(F.zip_with(blocks, scan(merged, F.lit(zero)), scan))

    def split(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda i: F.slice(items, i, BLOCK))

    return _once(_once(values, split), scan_blocks)


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` from left to right, as SPANS: start, place of the kind, end, match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(pair: Column, before: Column) -> Column:
        start = before + pair["gap"]
        end = start + F.length(pair["match"])
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["match"].alias("match"))

    def add_places(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: p["gap"] + F.length(p["match"]))
        return F.zip_with(pairs, _before(lengths, lambda a, b: a + b, 0), place)

    def add_gaps(matches: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        return F.zip_with(between, matches, lambda b, m: F.struct(F.length(b).alias("gap"), m.alias("match")))

    none = F.array().cast(SPANS)
    return _once(found, lambda m: F.when(F.size(m) == 0, none).otherwise(_once(add_gaps(m), add_places)))


def _apart(patterns: Column, candidates: Column) -> Column:
    """The candidates that overlap no pattern span, found in order of start.

    A candidate overlaps one if an earlier span reaches beyond its start or the next span starts before its end.
    """
    known = lambda span: span["kind"] < KINDS.index("entropy")
    larger, smaller = lambda a, b: F.greatest(a, b), lambda a, b: F.least(a, b)

    def pick(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(known(s), s["end"]).otherwise(F.lit(0)))
        starts = F.transform(F.reverse(spans), lambda s: F.when(known(s), s["start"]).otherwise(F.lit(FAR)))
        reached, following = _before(ends, larger, 0), F.reverse(_before(starts, smaller, FAR))
        bounds = F.zip_with(reached, following, lambda r, f: F.struct(r.alias("reached"), f.alias("following")))
        placed = F.zip_with(spans, bounds, lambda s, b: F.struct(s.alias("span"), b.alias("bounds")))
        free = lambda p: (
            ~known(p["span"])
            & (p["bounds"]["reached"] <= p["span"]["start"])
            & (p["bounds"]["following"] >= p["span"]["end"])
        )
        return F.transform(F.filter(placed, free), lambda p: p["span"])

    alone = (F.size(patterns) == 0) | (F.size(candidates) == 0)
    return F.when(alone, candidates).otherwise(_once(F.array_sort(F.concat(patterns, candidates)), pick))


def window_entropy(match: Column, window: Column) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` neighbouring characters of ``match``.

    The window slides by one character at a time: one count falls, one rises, and the sum of
    ``c * log2(c)`` over all counts changes by those terms only. Characters outside ALPHABET count as one.
    """
    codes = F.transform(F.split(match, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    known = F.struct(codes.alias("codes"), window.alias("window"))
    return _once(known, lambda k: _highest_entropy(k["codes"], k["window"]))


def _highest_entropy(codes: Column, window: Column) -> Column:
    """The highest entropy of any ``window`` neighbouring items of ``codes``."""

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def step(state: Column, i: Column) -> Column:
        enters = F.get(codes, i)
        leaves = F.coalesce(F.get(codes, i - window), F.lit(-1))
        fallen = F.coalesce(F.get(state["counts"], leaves), F.lit(1))
        risen = F.get(state["counts"], enters) - (enters == leaves).cast("int")
        total = state["total"] - term(fallen) + term(fallen - 1) - term(risen) + term(risen + 1)
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        entropy = F.when(i >= window - 1, F.log2(window) - total / window).otherwise(F.lit(0.0))
        best = F.greatest(state["best"], entropy)
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

    begin = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    places = F.sequence(F.lit(0), F.greatest(F.size(codes) - 1, F.lit(0)))
    return F.aggregate(places, begin, step, lambda state: state["best"])


def _suspicious(match: Column) -> Column:
    """Whether a candidate is no allowed string and has a window that reaches its class's entropy limit."""
    place, window = F.lit(len(WINDOWS)), F.lit(WINDOWS[-1])
    for i, size in reversed(list(enumerate(WINDOWS, 1))):
        place = F.when(F.length(match) >= size, i).otherwise(place)
        window = F.when(F.length(match) >= size, size).otherwise(window)
    limits = F.lit(None).cast("array<double>")
    for pattern, bits in reversed(ENTROPY_LIMITS):
        limits = F.when(match.rlike(pattern), F.array(*map(F.lit, bits))).otherwise(limits)
    allowed = match.rlike("|".join(f"(?:{p})" for p in ALLOWED))
    return F.when(allowed, False).otherwise(window_entropy(match, window) >= F.element_at(limits, place))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``patterns`` and ``entropic``, arrays of structs start, kind, end, match.

    ``patterns`` holds assigned passwords and keys, access keys and long hexadecimal strings;
    ``entropic`` holds further strings whose characters look random. ``kind`` is the place in KINDS.
    Positions are code points, the end is exclusive, and spans are in order of start, then kind.
    Null and empty texts have none. Repeated rows each give a row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(
        _matches(text, ASSIGNED, "assign"), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED, 2)) >= 6
    )
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = source.select(
        "id",
        F.array_sort(F.concat(assigned, _matches(text, ACCESS_KEY, "access"), _matches(text, HEX, "hex"))).alias("patterns"),
        _matches(text, CANDIDATE, "entropy").alias("candidates"),
    )

    entropic = F.filter(_apart(F.col("patterns"), F.col("candidates")), lambda c: _suspicious(c["match"]))
    return found.select(F.col("id").alias(id_column), "patterns", entropic.alias("entropic"))


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""

    def show(span: Column) -> Column:
        kind = F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
        return F.concat_ws(":", kind, span["start"].cast("string"), span["end"].cast("string"))

    return F.array_join(F.transform(spans, show), ",")
