"""Encode texts into SentencePiece BPE pieces with seeded merge dropout, and decode them without loss.

The vocabulary of a SentencePiece BPE model with byte fallback is used as it is. Text is cut into
units that no piece crosses: a run of blanks with the word after it, or a line break. Each unit
starts as characters and merges its best pair again and again. Dropout skips a candidate merge when
a hash of seed, text, the unit's place in the text and the merge's place in the unit falls under the
dropout rate. Each occurrence of a word is so drawn anew, while the same seed always gives the same
pieces for a text and another seed gives others.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .batches import flatten, hash_strings, map_texts, mix, sum_by_list

BLANK = "▁"
UNITS = re.compile(r" *[^ \n]+|\n| +")
LAST = np.int32(2**31 - 1)
LONG_UNIT = 64
CHUNK = 8192
KNOWN_UNITS = 600_000


class PieceModel:
    """A SentencePiece BPE vocabulary as numpy tables."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.bytes = np.full(256, processor.unk_id(), dtype=np.int32)
        self.is_byte = np.zeros(self.size, dtype=bool)
        texts, order = {}, np.full(self.size, LAST, dtype=np.int32)
        raw = [b""] * self.size
        for i in range(self.size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                raw[i] = bytes([int(piece[3:-1], 16)])
                self.bytes[raw[i][0]] = i
                self.is_byte[i] = True
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                texts[piece.replace(BLANK, " ")] = i
                raw[i] = piece.replace(BLANK, " ").encode()
        scores = np.array([processor.get_score(i) for i in range(self.size)])
        order[np.argsort(-scores, kind="stable")] = np.arange(self.size, dtype=np.int32)
        self.order, self.by_order = order, np.argsort(order).astype(np.int32)
        self.piece_bytes = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.piece_starts = np.concatenate([[0], np.cumsum([len(x) for x in raw])])
        self.characters = np.full(0x110000, -1, dtype=np.int32)
        for text, i in texts.items():
            if len(text) == 1:
                self.characters[ord(text)] = i
        self._build_pairs(texts)
        self.forget()

    def forget(self) -> None:
        """Empty the store of units that were encoded before."""
        self.known = np.zeros(0, dtype=np.uint64)
        self.slots = np.zeros(0, dtype=np.int64)
        self.stored = np.zeros(0, dtype=np.int32)
        self.stored_ends = np.zeros(1, dtype=np.int64)

    def _build_pairs(self, texts: dict[str, int]) -> None:
        """Hash table from a pair of pieces to the order of the piece that they form."""
        pairs = {}
        for text, i in texts.items():
            for cut in range(1, len(text)):
                left, right = texts.get(text[:cut]), texts.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = self.order[i]
        keys = np.fromiter(pairs, dtype=np.int64, count=len(pairs))
        values = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        self.pairs = {int(k): int(v) for k, v in zip(keys, values, strict=True)}
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, LAST, dtype=np.int32)
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slots] < 0
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), dtype=bool)
            rest[first] = False
            taken = self.keys[slots] != keys
            rest &= taken
            keys, values = keys[rest], values[rest]
            slots = (slots[rest] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        scrambled = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (scrambled >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Order of the piece that each pair forms, LAST for none; a lower order merges first."""
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], LAST)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0) & (keys >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            at = self.keys[slots[open_]]
            hit = at == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (at >= 0)]
        return found


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The tables of a model, built once per process."""
    return PieceModel(model)


def _skipped(keys: np.ndarray, start, middle, end, dropout: float) -> np.ndarray:
    """Whether the keyed hash drops the merge of [start, middle) with [middle, end)."""
    place = (np.uint64(1) + start.astype(np.uint64)) * np.uint64(0x100000001B3)
    place = (place + middle.astype(np.uint64)) * np.uint64(0x100000001B3) + end.astype(np.uint64)
    return (mix(keys ^ mix(place)) >> np.uint64(11)).astype(np.float64) < dropout * 2.0**53


def _merge_short(model: PieceModel, points: np.ndarray, keys: np.ndarray, lengths: np.ndarray, dropout: float):
    """Merge units given as rows of code points; returns the pieces and which of them remain."""
    n, width = points.shape
    row = np.arange(n)
    pieces = np.full((n, width + 1), -1, dtype=np.int32)
    pieces[:, :width] = model.characters[points]
    alive = np.arange(width) < lengths[:, None]
    after = np.tile(np.arange(1, width + 2, dtype=np.int16), (n, 1))
    before = np.tile(np.arange(-1, width, dtype=np.int16), (n, 1))
    agenda = np.full((n, width), LAST, dtype=np.int32)

    def refresh(rows: np.ndarray, left: np.ndarray) -> None:
        """Put the pair that starts at ``left`` on the agenda, unless dropout skips it."""
        right = after[rows, left].astype(np.int64)
        ok = right < lengths[rows]
        rank = np.full(len(rows), LAST, dtype=np.int32)
        r, a, b = rows[ok], left[ok], right[ok]
        found = model.merge_order(pieces[r, a], pieces[r, b])
        if dropout > 0:
            hit = np.flatnonzero(found < LAST)
            ends = after[r[hit], b[hit]].astype(np.int64)
            found[hit[_skipped(keys[r[hit]], a[hit], b[hit], ends, dropout)]] = LAST
        rank[ok] = found
        agenda[rows, left] = rank

    if width > 1:
        found = model.merge_order(pieces[:, : width - 1].ravel(), pieces[:, 1:width].ravel())
        if dropout > 0:
            hit = np.flatnonzero(found < LAST)
            rows, left = np.divmod(hit, width - 1)
            found[hit[_skipped(keys[rows], left, left + 1, left + 2, dropout)]] = LAST
        agenda[:, : width - 1] = found.reshape(n, width - 1)
    while width > 1:
        best = agenda.argmin(axis=1)
        rank = agenda[row, best]
        rows = np.flatnonzero(rank < LAST)
        if not len(rows):
            break
        left = best[rows]
        right = after[rows, left].astype(np.int64)
        follower = after[rows, right].astype(np.int64)
        pieces[rows, left] = model.by_order[rank[rows]]
        alive[rows, right] = False
        agenda[rows, right] = LAST
        after[rows, left] = follower
        before[rows, np.minimum(follower, width)] = left
        refresh(rows, left)
        earlier = before[rows, left].astype(np.int64)
        has = earlier >= 0
        refresh(rows[has], earlier[has])
    return pieces[:, :width], alive


def _merge_long(model: PieceModel, points: np.ndarray, key: np.uint64, dropout: float):
    """The same merges for one unit of any length, from a heap."""
    n = len(points)
    pieces = model.characters[points].tolist()
    alive, after, before = [True] * n, list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, int, int]] = []

    def push(left: int) -> None:
        right = after[left] if left >= 0 else n
        if right >= n or pieces[left] < 0 or pieces[right] < 0:
            return
        rank = model.pairs.get(pieces[left] * model.size + pieces[right])
        if rank is None:
            return
        place = (np.array([x]) for x in (left, right, after[right]))
        if dropout > 0 and _skipped(np.array([key]), *place, dropout)[0]:
            return
        heapq.heappush(agenda, (rank, left, right, after[right]))

    for i in range(n):
        push(i)
    while agenda:
        rank, left, right, end = heapq.heappop(agenda)
        if not (alive[left] and alive[right] and after[left] == right and after[right] == end):
            continue
        pieces[left], alive[right], after[left] = int(model.by_order[rank]), False, end
        if end < n:
            before[end] = left
        push(left)
        push(before[left])
    return np.array(pieces, dtype=np.int32), np.array(alive)


def _with_bytes(model: PieceModel, pieces: np.ndarray, points: np.ndarray, counts: np.ndarray):
    """Replace characters without a piece by the pieces of their UTF-8 bytes."""
    unknown = np.flatnonzero(pieces < 0)
    if not len(unknown):
        return pieces, counts
    values = points[unknown]
    width = 1 + (values > 0x7F) + (values > 0x7FF) + (values > 0xFFFF)
    repeats = np.ones(len(pieces), dtype=np.int64)
    repeats[unknown] = width
    out = np.repeat(pieces, repeats)
    raw = "".join(map(chr, values.tolist())).encode("utf-8", "surrogatepass")
    out[out < 0] = model.bytes[np.frombuffer(raw, dtype=np.uint8)]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return out, sum_by_list(repeats, offsets)


def encode_units(model: PieceModel, units: list[str], keys: np.ndarray, dropout: float = 0.0):
    """Pieces of each unit: all in a row, and how many each has, in the order of ``units``."""
    lengths = np.array([len(u) for u in units], dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    ascending = lengths[order]
    parts, counts = [], []
    start = 0
    while start < len(order):
        width = int(ascending[start])
        stop = min(int(np.searchsorted(ascending, width, side="right")), start + CHUNK)
        chosen = order[start:stop]
        if width > LONG_UNIT:
            stop, chosen = start + 1, order[start : start + 1]
            points = np.frombuffer(units[chosen[0]].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            pieces, alive = _merge_long(model, points, keys[chosen[0]], dropout)
            kept, points, count = pieces[alive], points[alive], np.array([alive.sum()])
        else:
            points = np.array([units[i] for i in chosen], dtype=f"<U{width}").view(np.uint32).reshape(-1, width)
            pieces, alive = _merge_short(model, points, keys[chosen], lengths[chosen], dropout)
            kept, points, count = pieces[alive], points[alive], alive.sum(axis=1)
        kept, count = _with_bytes(model, kept, points, count)
        parts.append(kept)
        counts.append(count)
        start = stop
    if not parts:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
    by_length = np.concatenate(counts)
    starts = np.concatenate([[0], np.cumsum(by_length)[:-1]])
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    count = by_length[place]
    return gather(np.concatenate(parts), starts[place], count), count


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``values[start : start + count]``, one after another."""
    total = np.cumsum(counts)
    shift = np.repeat(starts - (total - counts), counts)
    return values[shift + np.arange(len(shift))]


def _stored_units(model: PieceModel, units: np.ndarray):
    """Where the store holds the pieces of each unit without dropout, and how many; new units are encoded first.

    The store lasts as long as the process, since words return in later texts, and starts anew
    when it holds KNOWN_UNITS units.
    """
    if len(model.known) > KNOWN_UNITS:
        model.forget()
    keys = pd.util.hash_array(units, categorize=False)
    new = np.flatnonzero(~np.isin(keys, model.known))
    if len(new):
        pieces, counts = encode_units(model, list(units[new]), keys[new])
        known = np.concatenate([model.known, keys[new]])
        slots = np.concatenate([model.slots, np.arange(len(model.slots), len(known))])
        order = np.argsort(known)
        model.known, model.slots = known[order], slots[order]
        model.stored = np.concatenate([model.stored, pieces])
        model.stored_ends = np.concatenate([model.stored_ends, model.stored_ends[-1] + np.cumsum(counts)])
    slots = model.slots[np.searchsorted(model.known, keys)]
    return model.stored_ends[slots], model.stored_ends[slots + 1] - model.stored_ends[slots]


def encode_texts(
    model: PieceModel, texts: list[str], dropout: float = 0.0, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts in a row, and the offset at which each text starts."""
    units, offsets = flatten([UNITS.findall(" " + t) if t else [] for t in texts])
    if not units:
        return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
    if dropout > 0:
        salt = mix(np.uint64(seed % 2**64) + mix(np.float64(dropout).view(np.uint64)[None]))
        counts = np.diff(offsets)
        place = np.arange(len(units)) - np.repeat(offsets[:-1], counts)
        keys = mix(np.repeat(mix(hash_strings(texts) ^ salt), counts) + place.astype(np.uint64))
        pieces, per_unit = encode_units(model, units, keys, dropout)
    else:
        values = np.empty(len(units), dtype=object)
        values[:] = units
        codes, distinct = pd.factorize(values)
        starts, counts = _stored_units(model, distinct)
        per_unit = counts[codes]
        pieces = gather(model.stored, starts[codes], per_unit)
    ends = np.concatenate([[0], np.cumsum(per_unit)])
    return pieces, ends[offsets]


def decode_pieces(model: PieceModel, pieces: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The texts that ``pieces`` spell; the blank that encoding put first is taken off."""
    widths = np.diff(model.piece_starts)[pieces]
    raw = gather(model.piece_bytes, model.piece_starts[pieces], widths).tobytes()
    ends = np.concatenate([[0], np.cumsum(widths)])[offsets]
    return [raw[a:b].decode("utf-8", "replace")[1:] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode_pieces(
    df: DataFrame,
    model: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Each row's piece ids: columns id, ``pieces`` (int array), ``n_pieces`` and ``restored``.

    ``restored`` tells whether decoding the pieces gave the text back; it does for every text. A
    null or empty text has no pieces. Repeated rows are encoded alike. Other columns are left out.
    """

    def encode(part: pd.DataFrame) -> pd.DataFrame:
        tables, texts = piece_model(model), part["text"].tolist()
        pieces, offsets = encode_texts(tables, texts, dropout, seed)
        return pd.DataFrame(
            {
                "id": part["id"],
                "pieces": np.split(pieces, offsets[1:-1]) if len(part) else [],
                "n_pieces": np.diff(offsets),
                "restored": [a == b for a, b in zip(decode_pieces(tables, pieces, offsets), texts, strict=True)],
            }
        )

    kind = df.schema[id_column].dataType.simpleString()
    source = df.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    encoded = map_texts(source, "text", encode, f"id {kind}, pieces array<int>, n_pieces bigint, restored boolean")
    return encoded.withColumnRenamed("id", id_column)


def decode_texts(df: DataFrame, model: bytes, id_column: str = "doc_id", pieces_column: str = "pieces") -> DataFrame:
    """Texts of encoded rows: columns id and ``text``; null or no pieces give an empty text."""

    def run(batches):
        for batch in batches:
            lists = [np.zeros(0, dtype=np.int32) if x is None else np.asarray(x, dtype=np.int32) for x in batch["pieces"]]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
            pieces = np.concatenate([*lists, np.zeros(0, dtype=np.int32)])
            yield pd.DataFrame({"id": batch["id"], "text": decode_pieces(piece_model(model), pieces, offsets)})

    kind = df.schema[id_column].dataType.simpleString()
    source = df.selectExpr(f"`{id_column}` AS id", f"`{pieces_column}` AS pieces")
    return source.mapInPandas(run, f"id {kind}, text string").withColumnRenamed("id", id_column)
