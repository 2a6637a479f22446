"""A quality classifier: histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import column_values

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGIT = bytes(range(48, 58))
_SPACE = b" \t\n\r\x0b\x0c"
_CLASSES = [_UPPER, _LOWER, _DIGIT, _SPACE, b"#*$%&|<>", b"!?", b".,;:", b"|", b"\"'=/\\{}[]()", bytes(range(128, 256))]
N_FEATURES = len(_CLASSES) + 10


def text_statistics(text: bytes | None) -> list[float]:
    """Statistics of one whole text; NULL counts as empty."""
    text = text or b""
    size = len(text)
    shares = [(size - len(text.translate(None, c))) / max(size, 1) for c in _CLASSES]
    tokens = text.split()
    n = len(tokens)
    seen = Counter(tokens)
    lines = [x for x in text.split(b"\n") if x.strip()]
    pairs = len(set(zip(tokens, tokens[1:])))
    return [
        *shares,
        np.log1p(size),
        np.log1p(n),
        sum(map(len, tokens)) / max(n, 1),
        len(seen) / max(n, 1),
        pairs / max(n - 1, 1),
        (seen.most_common(1)[0][1] if seen else 0) / max(n, 1),
        sum(c for w, c in seen.items() if len(w) == 1) / max(n, 1),
        sum(c for w, c in seen.items() if w.isupper()) / max(n, 1),
        len(lines) / max(n, 1),
        len(set(lines)) / max(len(lines), 1),
    ]


@dataclass(frozen=True)
class BoostSettings:
    """``sample_rows`` bounds the labelled documents that the driver learns from."""

    sample_rows: int = 20_000
    trees: int = 80
    depth: int = 4
    bins: int = 64
    rate: float = 0.15
    ridge: float = 5.0
    seed: int = 3


@dataclass(frozen=True)
class TreeModel:
    """Complete binary trees as flat arrays, children of node i at 2i+1 and 2i+2."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def train_trees(x: np.ndarray, y: np.ndarray, settings: BoostSettings = BoostSettings()) -> TreeModel:
    """Fit boosted trees to the logistic loss on binned features, level by level."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**settings.depth - 1, 2**settings.depth
    feature = np.zeros((settings.trees, inner), np.int64)
    cut = np.full((settings.trees, inner), np.inf)
    leaf = np.zeros((settings.trees, leaves))
    if len(y) == 0 or y.min() == y.max():
        return TreeModel(start, feature, cut, leaf)
    m = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, settings.bins)[1:-1])) for f in range(m)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(m)], axis=1)
    flat = binned + np.arange(m) * settings.bins
    score = np.full(len(y), start)
    for t in range(settings.trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(settings.depth):
            width = 2**level
            at = ((node - (width - 1))[:, None] * (m * settings.bins) + flat).ravel()
            shape = (width, m, settings.bins)
            g = np.bincount(at, np.repeat(grad, m), width * m * settings.bins).reshape(shape).cumsum(2)
            h = np.bincount(at, np.repeat(hess, m), width * m * settings.bins).reshape(shape).cumsum(2)
            rg, rh = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = g**2 / (h + settings.ridge) + rg**2 / (rh + settings.ridge) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + settings.ridge)
            gain[(h < 1) | (rh < 1)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for i in range(width):
                f, b = divmod(int(best[i]), settings.bins)
                if gain[i, f, b] > 1e-6 and b < len(edges[f]):
                    feature[t, width - 1 + i], cut[t, width - 1 + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > cut[t, node])
        node -= inner
        g, h = np.bincount(node, grad, leaves), np.bincount(node, hess, leaves)
        leaf[t] = settings.rate * g / (h + settings.ridge)
        score += leaf[t, node]
    return TreeModel(start, feature, cut, leaf)


def _statistics(docs: DataFrame, id_col: str, text_col: str, extra: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(stats, pa.list_(pa.float64())), *batch.columns[1:]], ["stats", *batch.schema.names[1:]])

    kinds = dict(docs.dtypes)
    columns = [id_col, *extra]
    return docs.select(F.col(text_col).cast("binary").alias("text"), *columns).mapInArrow(
        run, "stats array<double>, " + ", ".join(f"`{c}` {kinds[c]}" for c in columns)
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: BoostSettings = BoostSettings(), id_col: str = "doc_id",
    text_col: str = "text", label_col: str = "quality",
) -> TreeModel:
    """Learn ``label_col`` (0 or 1) of ``labels`` from the statistics of the labelled texts.

    At most ``sample_rows`` labelled ids, chosen by a hash, are used.  Rows
    without id or label are ignored, and so are ids that aren't in ``docs``.
    Without labels of both kinds the model scores every text alike.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("double").alias("_label"))
    sample = known.orderBy(F.xxhash64(F.lit(settings.seed), id_col), id_col).limit(settings.sample_rows)
    # The sample has at most sample_rows ids and labels.
    picked = docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
    rows = _statistics(picked, id_col, text_col, ["_label"]).orderBy(id_col).select("stats", "_label").toPandas()
    x = np.array(rows["stats"].tolist(), float).reshape(-1, N_FEATURES)
    return train_trees(x, rows["_label"].to_numpy(float), settings)


def score_quality(docs: DataFrame, model: TreeModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that a text is of good quality.

    Whole texts are scored; NULL and empty texts get the score of an empty
    text.  A column of that name is replaced; rows are kept one by one.
    """
    columns = [c for c in docs.columns if c != score_col]
    schema = docs.select(*(F.col(f"`{c}`") for c in columns)).schema.add(score_col, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in column_values(batches):
            texts = batch.column(batch.schema.get_field_index("_text"))
            stats = np.array([text_statistics(t.as_py()) for t in texts], float).reshape(-1, N_FEATURES)
            kept = [batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(model.scores(stats), pa.float64())], [*columns, score_col])

    return docs.select(*(F.col(f"`{c}`") for c in columns), F.col(text_col).cast("binary").alias("_text")).mapInArrow(run, schema)
