"""Quality rules from tokenizer fertility: how well public vocabularies fit a text.

Garbled, mis-decoded or repetitive text takes more pieces per character, falls back to single bytes
or uses few different pieces. Two vocabularies measure each text: a SentencePiece one, and a byte-level
one that was made for many languages. Each script has a band for the figures of each vocabulary, since
vocabularies fit scripts unequally, and some languages have a closer one. Plain counts of words, symbols
and repetition come with them.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .batches import flatten, gram_hashes, hash_strings, inside, map_texts, mix, sum_by_list
from .pieces import encode_texts, piece_model

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
REPEAT_WINDOW = 8

#: How byte-level vocabularies of this kind split a text before they merge bytes.
BYTE_UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, so that a text without blanks takes time in step with its length.
BLOCK = 10_000


class Band(NamedTuple):
    """Limits for the figures of one vocabulary; texts of LEAST_PIECES pieces or more must keep them."""

    chars_per_piece: tuple[float, float]
    most_byte_share: float
    least_entropy: float


LEAST_PIECES = 50
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "arabic": ((0x600, 0x77F),),
    "other": ((0x530, 0x5FF), (0x780, 0x1DFF), (0x2E80, 0x10FFFF)),
}
#: For each script, the bands of the SentencePiece and of the byte-level vocabulary.
BANDS = {
    "latin": (Band((1.3, 12.0), 0.15, 4.0), Band((1.5, 12.0), 0.2, 3.9)),
    "greek": (Band((0.7, 12.0), 0.35, 3.0), Band((1.2, 12.0), 0.3, 3.5)),
    "cyrillic": (Band((1.0, 12.0), 0.25, 3.0), Band((1.2, 12.0), 0.3, 3.5)),
    "arabic": (Band((0.7, 12.0), 0.35, 3.0), Band((1.0, 12.0), 0.4, 3.5)),
    "other": (Band((0.25, 12.0), 0.95, 2.5), Band((0.25, 12.0), 1.0, 2.5)),
}
#: Characters per piece of the byte-level vocabulary that ordinary text of a language exceeds and the same
#: letters in random order don't reach.
LANGUAGE_LEAST = {"ar": 1.6, "el": 1.5, "ko": 1.2, "pl": 2.0, "ru": 1.9, "tr": 2.0, "vi": 1.7}


class ByteVocabulary:
    """A byte-level vocabulary from a file of pieces in base64, each with its rank."""

    def __init__(self, content: bytes):
        from tiktoken import Encoding

        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, content.splitlines())}
        self.size = max(ranks.values()) + 1
        self.encoding = Encoding("bytes", pat_str=BYTE_UNITS, mergeable_ranks=ranks, special_tokens={})
        self.is_part = np.zeros(self.size, dtype=bool)
        for piece, rank in ranks.items():
            self.is_part[rank] = "\ufffd" in piece.decode(errors="replace")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces of ``texts`` in order, and the offset where each text starts (one more at the end)."""
        blocks, offsets = flatten([[t[i : i + BLOCK] for i in range(0, len(t), BLOCK)] for t in texts])
        found = [self.encoding.encode_to_numpy(b, disallowed_special=()) for b in blocks]
        ends = np.concatenate([[0], np.cumsum([len(f) for f in found], dtype=np.int64)])
        return np.concatenate([np.zeros(0, dtype=np.int64), *found]).astype(np.int64), ends[offsets].astype(np.int64)


@lru_cache(maxsize=2)
def byte_vocabulary(content: bytes) -> ByteVocabulary:
    return ByteVocabulary(content)


def script(text: str) -> str:
    """The script with most letters in the text's code points; Latin for none."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    counts = [sum(((points >= low) & (points <= high)).sum() for low, high in ranges) for ranges in SCRIPTS.values()]
    return list(SCRIPTS)[int(np.argmax(counts))]


def _repeated_lines(text: str) -> int:
    lines = [s for s in text.split("\n") if s.strip(SPACES)]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of REPEAT_WINDOW words found twice or more in it."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(inside(offsets, REPEAT_WINDOW))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[starts]
    keys = gram_hashes(words, REPEAT_WINDOW)[starts] ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = starts[order[np.append(same, False) | np.append(False, same)]] if len(keys) else starts
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + REPEAT_WINDOW, -1)
    return sum_by_list((np.cumsum(covered)[:-1] > 0).astype(np.int64), offsets)


def piece_entropy(pieces: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Shannon entropy in bits of each text's piece frequencies."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    cells = np.sort(owner * size + pieces)
    edges = np.flatnonzero(np.diff(cells, prepend=-1))
    counts = np.diff(np.append(edges, len(cells)))
    text = cells[edges] // size
    total = np.maximum(np.diff(offsets), 1)
    return np.log2(total) - np.bincount(text, counts * np.log2(counts), len(total)) / total


def fertility_rules(
    documents: DataFrame,
    model: bytes,
    byte_pieces: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str | None = None,
    bands: dict[str, tuple[Band, Band]] | None = None,
) -> DataFrame:
    """One row per document: word and repetition counts, fertility figures and the verdict ``fits``.

    Columns: id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``script``, ``chars_per_piece``, ``byte_share``, ``entropy`` and ``fits``. The three figures are arrays
    with the value of the SentencePiece vocabulary ``model`` and of the byte-level one ``byte_pieces``.
    A text fits if it keeps its script's bands for both and, where its language is known, the limit of
    that. Null and empty texts have zero counts. Texts of fewer than LEAST_PIECES pieces fit, as their
    figures say little. Repeated rows each give a row.
    """
    limits = bands or BANDS
    kind = documents.schema[id_column].dataType.simpleString()

    def measure(part: pd.DataFrame) -> pd.DataFrame:
        texts, tables, ranks = part["text"].tolist(), piece_model(model), byte_vocabulary(byte_pieces)
        words, offsets = flatten([t.encode().split() for t in texts])
        scripts, lengths = [script(t) for t in texts], part["text"].str.len().to_numpy(dtype=np.int64)
        figures, fits = [], np.ones(len(texts), dtype=bool)
        encoded = (*encode_texts(tables, texts), tables.is_byte, tables.size), (*ranks.encode(texts), ranks.is_part, ranks.size)
        for i, (pieces, ends, is_byte, size) in enumerate(encoded):
            count = np.diff(ends)
            some = np.maximum(count, 1)
            chars, entropy = lengths / some, piece_entropy(pieces, ends, size)
            share = sum_by_list(is_byte[pieces].astype(np.int64), ends) / some
            least, most, bytes_most, entropy_least = np.array(
                [(*limits[s][i].chars_per_piece, *limits[s][i][1:]) for s in scripts]
            ).T
            if i:
                least = np.maximum(least, part["language"].map(LANGUAGE_LEAST).fillna(0).to_numpy(dtype=float))
            within = (chars >= least) & (chars <= most) & (share <= bytes_most) & (entropy >= entropy_least)
            fits &= (count < LEAST_PIECES) | within
            figures.append((chars, share, entropy))
        chars, share, entropy = (list(np.stack(pair, axis=1)) for pair in zip(*figures, strict=True))
        return pd.DataFrame(
            {
                "id": part["id"],
                "n_words": np.diff(offsets),
                "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
                "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
                "n_dup_lines": [_repeated_lines(t) for t in texts],
                "n_repeat_words": _repeated_words(hash_strings(words), offsets),
                "script": scripts,
                "chars_per_piece": chars,
                "byte_share": share,
                "entropy": entropy,
                "fits": fits,
            }
        )

    language = f"CAST(`{language_column}` AS string)" if language_column else "CAST(NULL AS string)"
    source = documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text", f"{language} AS language")
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    figures = "script string, chars_per_piece array<double>, byte_share array<double>, entropy array<double>, fits boolean"
    return map_texts(source, "text", measure, f"id {kind}, {counts}, {figures}").withColumnRenamed("id", id_column)
