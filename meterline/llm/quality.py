"""Quality scores from a regularised quadratic discriminant over document statistics.

Each text is described by a few statistics (length, repetition, kinds of
characters, lines), on scales on which they are roughly normal. Each class gets
its own mean and covariance; a covariance is shrunk towards the classes' common
one and towards its diagonal, so that few examples still give a stable one. A
score is the log-density difference of the two classes, from Mahalanobis
distances by Cholesky factors that are computed once, and their shares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import map_rows, prepare

SHRINK_TO_COMMON = 0.05
SHRINK_TO_DIAGONAL = 0.05
_FLOOR = 1e-3
STATISTICS = (
    "words", "word_length", "distinct", "top_word", "repeats", "upper", "digits", "marks", "stops", "lines",
    "line_repeats", "bytes_a_word",
)
_KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b" \t\n\r", b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"), 1):
    _KIND[list(_bytes)] = _kind


def statistics(text: str) -> list[float]:
    """The statistics of a text in the order of ``STATISTICS``; defined for empty texts too."""
    words, raw = text.split(), text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(_KIND, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=6)
    n, size = max(1, len(words)), max(1.0, float(len(raw) - kinds[4]))
    counts = Counter(words)
    lines = text.split("\n")
    share = lambda part, whole: np.log((part + 0.5) / (whole + 1.0))
    return [
        np.log1p(len(words)),
        np.log(size / n),
        np.log(max(1, len(counts))) / np.log(n + 1.0),
        share(max(counts.values(), default=0), n),
        share(sum(map(eq, words, words[1:])), n),
        share(kinds[1], size),
        share(kinds[2], size),
        share(kinds[5], size),
        share(kinds[3], n),
        share(len(lines), n),
        share(len(lines) - len(set(lines)), len(lines)),
        np.log(len(text) + 1.0) - np.log(len(raw) + 1.0),
    ]


def described(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of every row's text, in place; null texts count as empty."""

    def start():
        def work(batch):
            found = [statistics(t or "") for t in batch.column("text").to_pylist()]
            return [batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))]

        return work

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of classes 0 and 1; ``constant`` is the score where these are lacking."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    weights: list[float]
    constant: float | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if self.constant is not None:
            return np.full(len(x), self.constant)
        logs = [w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, w in zip(self.means, self.factors, self.weights)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(examples: DataFrame) -> Discriminant:
    """Fit on all rows of ``examples`` (x, label 0 or 1).

    With examples of one label only, every text scores as that label; without
    any, 0.5. Tasks add up counts, sums and products, so one small row per task and class
    reaches the driver.
    """
    prepare(examples.sparkSession)
    d = len(STATISTICS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            x = np.array(batch.column("x").to_pylist()).reshape(-1, d)
            x = np.c_[np.ones(len(x)), x]
            labels = np.array(batch.column("label").to_pylist())
            for label in (0, 1):
                some = x[labels == label]
                sums[label] += some.T @ some
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.ravel().tolist()], pa.list_(pa.float64()))})

    parts = examples.select("x", "label").mapInArrow(run, "sums array<double>")
    totals = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).sort("pos").collect()
    sums = np.array([t for _, t in totals]).reshape(2, d + 1, d + 1) if totals else np.zeros((2, d + 1, d + 1))
    counts = sums[:, 0, 0]
    if not counts.all():
        return Discriminant([], [], [], float(counts[1] / counts.sum()) if counts.any() else 0.5)
    means = [s[0, 1:] / s[0, 0] for s in sums]
    own = [s[1:, 1:] / s[0, 0] - np.outer(m, m) for s, m in zip(sums, means)]
    common = (own[0] * counts[0] + own[1] * counts[1]) / counts.sum()
    factors, weights = [], []
    for cov, count in zip(own, counts):
        cov = (1 - SHRINK_TO_COMMON) * cov + SHRINK_TO_COMMON * common
        cov = (1 - SHRINK_TO_DIAGONAL) * cov + SHRINK_TO_DIAGONAL * np.diag(np.diag(cov)) + _FLOOR * np.eye(d)
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        weights.append(float(np.log(count / counts.sum()) - np.log(np.diag(lower)).sum()))
    return Discriminant(means, factors, weights)


def score(rows: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, from ``doc_id`` and ``x``."""

    def start():
        def work(batch):
            x = np.array(batch.column("x").to_pylist()).reshape(-1, len(STATISTICS))
            return [batch.column("doc_id"), pa.array(model.score(x), pa.float64())]

        return work

    return map_rows(rows.select("doc_id", "x"), start, "doc_id long, score double")
