"""Score document quality with histogram gradient-boosted trees over document statistics.

The statistics do not depend on language: shares of symbols, capitals, digits and punctuation,
word and line lengths, repetition. Trees are fitted on the driver from a bounded sample of labelled
rows; every tree is complete and stored in flat arrays, so that a batch of documents walks all
trees by array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import map_texts

TRAINING_ROWS = 20_000
STATISTICS = (
    "log_words", "word_length", "distinct_words", "line_length", "repeated_lines", "capitals", "digits",
    "stops", "exclamations", "pipes", "symbols", "brackets", "non_ascii", "blanks",
)
BYTE_CLASSES = (
    range(65, 91), range(48, 58), b".,;:?'\"-", b"!", b"|", b"#*$%&@^~=+_\\/", b"<>[]{}()", range(128, 192), b" \t",
)


def statistics(text: str) -> np.ndarray:
    """The values named in STATISTICS for one text; all zero for an empty one."""
    if not text:
        return np.zeros(len(STATISTICS), dtype=np.float32)
    counts = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n, size = max(1, len(words)), len(text)
    shares = [counts[list(chars)].sum() / size for chars in BYTE_CLASSES]
    first = [np.log1p(len(words)), size / n, len(set(words)) / n, np.log1p(size / len(lines))]
    return np.array([*first, 1 - len(set(lines)) / len(lines), *shares], dtype=np.float32)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: a row per tree, nodes in breadth-first order."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``."""
        total = np.full(len(values), self.prior)
        row = np.arange(len(values))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(values), dtype=np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (values[row, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    values: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64
) -> BoostedTrees:
    """Fit trees to 0/1 labels by logistic loss; without both labels the score is their mean, or 0.5."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    n, width = values.shape
    inner = 2**depth - 1
    if len(np.unique(labels)) < 2:
        trees = 0
    edges = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, bins)[1:-1])) if n else [] for f in range(width)]
    binned = np.stack([np.searchsorted(e, values[:, f]) for f, e in enumerate(edges)], axis=1)
    cells = binned + np.arange(width) * bins
    total = np.full(n, prior)
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            place = ((node - first)[:, None] * (width * bins) + cells).ravel()
            sums = [
                np.bincount(place, np.repeat(w, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                for w in (slope, curve)
            ]
            (g, h), (gs, hs) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + 1) + (gs - g) ** 2 / (hs - h + 1) - gs**2 / (hs + 1)
            gain[(h < 1) | (hs - h < 1)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(axis=1) > 1e-6):
                feature, cut = divmod(int(best[k]), bins)
                if cut < len(edges[feature]):
                    features[t, first + k], thresholds[t, first + k] = feature, edges[feature][cut]
            node = 2 * node + 1 + (values[np.arange(n), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        top, bottom = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        leaves[t] = rate * top / (bottom + 1)
        total += leaves[t, leaf]
    return BoostedTrees(prior, features, thresholds, leaves)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    learn_from: Column | None = None,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Every document's ``score`` (0 to 1, higher: label 1 is likelier) and ``predicted`` (score of 0.5 or more).

    ``labels`` has the documents' ids and a 0/1 label; other and null labels are ignored. The trees
    learn from the labelled rows for which ``learn_from`` (over the id) holds, at most
    ``training_rows`` of them, taken by the smallest hash of the id. Only the text enters a score.
    Null texts count as empty; without any label the score is 0.5.
    """
    checkpoint_dir(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()

    def measure(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": part["id"], "stats": [statistics(t) for t in part["text"]]})

    source = documents.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    measured = map_texts(source, "text", measure, f"id {kind}, stats array<float>").checkpoint(eager=True)
    known = labels.selectExpr(f"`{id_column}` AS id", f"`{label_column}` AS label").filter("label IN (0, 1)")
    if learn_from is not None:
        known = known.filter(learn_from)
    known = known.distinct().orderBy(F.xxhash64("id"), "label").limit(training_rows)
    sample = measured.join(F.broadcast(known), "id").orderBy("id", "label", "stats").limit(2 * training_rows).collect()
    values = np.array([r["stats"] for r in sample], dtype=np.float32).reshape(-1, len(STATISTICS))
    model = fit_trees(values, np.array([r["label"] for r in sample], dtype=np.float64))

    def score(batches):
        for batch in batches:
            rows = np.array(batch["stats"].tolist(), dtype=np.float32).reshape(-1, len(STATISTICS))
            scores = model.scores(rows)
            yield pd.DataFrame({"id": batch["id"], "score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    return measured.mapInPandas(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_column)
