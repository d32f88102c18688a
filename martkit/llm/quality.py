"""Text quality by a generalised additive model with pairwise interactions.

The score is a sum of table entries: one table for each feature of a text and
one for each of the few pairs of features that matter together. Boosting learns
them: in cycles over the features, a tree of a few leaves is fitted to what the
sum still gets wrong and is added to the feature's table. Scoring looks up the
bins of a text and adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import map_rows, ship

BINS, PAIR_BINS = 32, 8
CYCLES, PAIR_CYCLES, PAIRS = 150, 60, 8
RATE, SMOOTHING = 0.15, 2.0
#: Labelled rows that are learned from, at most about so many.
SAMPLE = 20_000

CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&<>@^~_=+\\/{}[]",
    "bar": b"|",
    "shout": b"!?",
    "stop": b".,;:",
    "other": bytes(range(128, 256)),
    "control": bytes([*range(9), *range(14, 32), 127]),
}
MEMBERS = np.array([[c in members for c in range(256)] for members in CLASSES.values()], np.float64).T
FEATURES = (*CLASSES, "words", "word_size", "distinct_words", "distinct_lines", "line_words", "distinct_pairs")


def features(text: str | None) -> list[float]:
    """Shares of kinds of characters, and sizes and repetition of words and lines."""
    data = (text or "").encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    size = max(len(data), 1)
    n = max(len(words), 1)
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ MEMBERS / size
    return [
        *kinds.tolist(),
        float(np.log1p(len(words))),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        len(set(lines)) / max(len(lines), 1),
        n / max(len(lines), 1),
        len(set(zip(words, words[1:]))) / max(n - 1, 1),
    ]


def tree(gradient: np.ndarray, weight: np.ndarray, splits: int = 3) -> np.ndarray:
    """Values per bin of a small tree over ordered bins, grown best split first."""
    cuts = [0, len(gradient)]
    g = np.concatenate(([0.0], np.cumsum(gradient)))
    h = np.concatenate(([0.0], np.cumsum(weight)))

    def value(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + SMOOTHING)

    for _ in range(splits):
        gains = []
        for a, b in zip(cuts, cuts[1:]):
            inner = np.arange(a + 1, b)
            if len(inner):
                gain = value(a, inner) + value(inner, b) - value(a, b)
                gains.append((float(gain.max()), int(inner[gain.argmax()])))
        if not gains or max(gains)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(gains)[1]])
    out = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + SMOOTHING)
    return out


@dataclass
class Model:
    """Bin edges per feature and the learned tables."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        bins = np.stack([np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)
        total = np.full(len(values), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for i, j, table in self.pairs:
            total += table[coarse(bins[:, i], self.edges[i]), coarse(bins[:, j], self.edges[j])]
        return 1 / (1 + np.exp(-total))


def coarse(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // (len(edges) + 1)


def learn(values: np.ndarray, labels: np.ndarray) -> Model:
    """Fit the tables by cyclic boosting of the logistic loss.

    Without rows, or with one label only, the model is a constant."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(v, np.arange(1, BINS) / BINS)) if len(v) else np.empty(0) for v in values.T]
    # Rare values beyond the last quantile, such as a few symbols among many texts without any, get bins too.
    for i, v in enumerate(values.T):
        tail = v[v > edges[i][-1]] if len(edges[i]) else v
        if len(tail):
            edges[i] = np.unique(np.concatenate((edges[i], np.quantile(tail, np.arange(0, 8) / 8))))
    model = Model(base, edges, [np.zeros(len(e) + 1) for e in edges], [])
    if len(set(labels.tolist())) < 2:
        return model
    bins = np.stack([np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(edges)], axis=1)
    total = np.full(len(values), base)

    def residual():
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(CYCLES):
        for i, table in enumerate(model.tables):
            gradient, weight = residual()
            step = RATE * tree(*(np.bincount(bins[:, i], x, len(table)) for x in (gradient, weight)))
            table += step
            total += step[bins[:, i]]
    gradient, weight = residual()
    small = np.stack([coarse(bins[:, i], e) for i, e in enumerate(edges)], axis=1)

    def cells(i: int, j: int, x: np.ndarray) -> np.ndarray:
        return np.bincount(small[:, i] * PAIR_BINS + small[:, j], x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    gains = [((cells(i, j, gradient) ** 2 / (cells(i, j, weight) + SMOOTHING)).sum(), i, j) for i, j in combinations(range(len(edges)), 2)]
    model.pairs = [(i, j, np.zeros((PAIR_BINS, PAIR_BINS))) for _, i, j in sorted(gains, reverse=True)[:PAIRS]]
    for _ in range(PAIR_CYCLES):
        for i, j, table in model.pairs:
            gradient, weight = residual()
            g, h = cells(i, j, gradient), cells(i, j, weight)
            # A split of the first feature, then a tree of the second on each side.
            side = tree(g.sum(axis=1), h.sum(axis=1), splits=1)
            step = np.empty_like(table)
            for leaf in np.unique(side):
                rows = side == leaf
                step[rows] = RATE * tree(g[rows].sum(axis=0), h[rows].sum(axis=0), splits=1)
            table += step
            total += step[small[:, i], small[:, j]]
    return model


def measured(docs: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            yield [*(batch[k] for k in keep), [features(t) for t in batch["__text"]]]

    types = dict(docs.select(*keep).dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keep), "features array<double>"])
    return map_rows(docs.select(*keep, F.col(text).alias("__text")), run, schema)


def learn_from(docs: DataFrame, label: str, text: str = "text", order: str = "doc_id", sample: int = SAMPLE) -> Model:
    """Learn ``label`` (0 or 1) from a hash sample of about ``sample`` labelled rows."""
    known = docs.where(F.col(label).isin(0, 1))
    share = sample / max(known.select(label).count(), 1)
    chosen = known.where(F.pmod(F.xxhash64(order), F.lit(1 << 30)) < F.lit(int(min(share, 1.0) * (1 << 30))))
    rows = measured(chosen, text, (order, label)).collect()
    rows.sort(key=lambda r: (str(r[0]), r.features))
    values = np.array([r.features for r in rows], np.float64).reshape(-1, len(FEATURES))
    return learn(values, np.array([r[label] for r in rows], np.float64))


def score_quality(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability of good quality.

    Null and empty texts are scored like any others."""
    shipped = ship(docs.sparkSession, model)

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        model = shipped()
        for batch in batches:
            values = np.array([features(t) for t in batch["__text"]])
            yield [*(batch[k] for k in keep), model.score(values).tolist()]

    types = dict(docs.select(*keep).dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keep), "score double"])
    return map_rows(docs.select(*keep, F.col(text).alias("__text")), run, schema)
