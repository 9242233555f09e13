"""Run numpy code over the texts of a DataFrame in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SLICE_CHARS = 2_000_000


def text_slices(frame: pd.DataFrame, column: str, max_chars: int = SLICE_CHARS) -> Iterator[pd.DataFrame]:
    """Consecutive rows of ``frame`` with about ``max_chars`` characters; a longer text stands alone."""
    ends = np.cumsum(frame[column].str.len().to_numpy(dtype=np.int64))
    start = 0
    while start < len(frame):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_chars, side="right")))
        yield frame.iloc[start:stop].reset_index(drop=True)
        start = stop


def map_texts(
    df: DataFrame, column: str, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """``function`` over every row of ``df``, whole texts at a time; null texts arrive as empty ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[column] = batch[column].fillna("").astype(object)
            for part in text_slices(batch, column):
                yield function(part)

    return df.mapInPandas(run, schema)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that close values get unrelated hashes."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def flatten(lists: list[list]) -> tuple[list, np.ndarray]:
    """All items of ``lists`` in order, and the offset where each list starts (one more at the end)."""
    offsets = np.zeros(len(lists) + 1, dtype=np.int64)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    return [item for items in lists for item in items], offsets


def hash_strings(items: list) -> np.ndarray:
    """64-bit hashes of strings or byte strings, the same in every process."""
    if not items:
        return np.zeros(0, dtype=np.uint64)
    values = np.empty(len(items), dtype=object)
    values[:] = items
    codes, unique = pd.factorize(values)
    return pd.util.hash_array(unique, categorize=False)[codes]


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mix(total)


def inside(offsets: np.ndarray, size: int) -> np.ndarray:
    """Mask of the positions at which ``size`` consecutive items belong to one list."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    count = max(0, int(offsets[-1]) - size + 1)
    return np.arange(count) + size <= ends[:count]


def sum_by_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each list."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
