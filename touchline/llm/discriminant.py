"""Document quality by a regularised quadratic discriminant over transformed text statistics.

Each class of labelled documents gives a mean and a covariance, shrunk towards its diagonal and a
multiple of the identity. A document's score compares the two Gaussian log-densities: squared
Mahalanobis distances by the cached Cholesky factors, plus log-determinants and log-priors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow import with_computed
from touchline.llm.words import NOT_BLANK, blocks, run_hashes, split_words

STATISTICS = ("word_length", "upper", "digits", "marks", "symbols", "pipes", "line_words", "distinct", "repeated_runs", "top_word", "lone_marks", "short_words", "ends")
# Kinds of bytes: lower-case letters and others, upper case, digits, full stops and commas, other marks, symbols, pipes, line breaks.
_KINDS = np.zeros(256, np.uint8)
_KINDS[65:91], _KINDS[48:58] = 1, 2
for _kind, _bytes in ((3, b".,"), (4, b"!?:;'\"()-/"), (5, b"#*$%&<>@[\\]^_`{}~+="), (6, b"|"), (7, b"\n"), (8, b" \t\r\x0b\x0c")):
    _KINDS[list(_bytes)] = _kind


# What a statistic of prose is about, as if every text began with so many ordinary words or bytes: it keeps short texts near the middle.
ORDINARY = 30


def _logit(part: np.ndarray, whole: np.ndarray, usual: float, weight: float = ORDINARY) -> np.ndarray:
    """Log-odds of a share that is ``usual`` in prose."""
    return np.log((part + weight * usual) / (np.maximum(whole - part, 0) + weight * (1 - usual)))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text: logarithms of sizes, log-odds of shares."""
    out = []
    for block in blocks(texts):
        words = split_words(block, NOT_BLANK)
        n, size = words.counts, np.diff(block.offsets)
        kinds, lengths = _KINDS[block.data], words.ends - words.starts
        bytes_of = np.array([np.bincount(kinds[a:b], minlength=9) for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)])
        runs = run_hashes(words.hashes, 3)
        distinct, repeated, top = np.zeros(len(n)), np.zeros(len(n)), np.zeros(len(n))
        for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
            if b > a:
                _, counts = np.unique(words.hashes[a:b], return_counts=True)
                distinct[k], top[k] = len(counts), counts.max()
                repeated[k] = max(0, b - a - 2) - len(np.unique(runs[a:max(a, b - 2)]))
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.bounds])
        last = kinds[words.ends - 1]
        share = lambda part, usual: _logit(part, n, usual)
        byte_share = lambda part, usual: _logit(part, size, usual, 6 * ORDINARY)
        out.append(np.stack([
            np.log((total(lengths) + 5 * ORDINARY) / (n + ORDINARY)), byte_share(bytes_of[:, 1], 0.02), byte_share(bytes_of[:, 2], 0.005),
            byte_share(bytes_of[:, 3:5].sum(1), 0.02), byte_share(bytes_of[:, 5], 0.002), byte_share(bytes_of[:, 6], 0.001),
            np.log((n + ORDINARY) / (bytes_of[:, 7] + 1)), share(distinct, 0.9), share(repeated, 0.02), share(top, 0.05),
            share(total((lengths == 1) & (last >= 3)), 0.005), share(total(lengths <= 3), 0.3), share(total((last >= 3) & (last < 7)), 0.12)], axis=1))
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """``docs`` with the array column ``into``; a null text counts as an empty one."""
    def compute():
        def run(texts: pa.Array) -> list:
            rows = text_statistics(texts)
            return [pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32()), pa.array(rows.ravel()))]
        return run
    return with_computed(docs, text, {into: "array<double>"}, compute)


@dataclass(frozen=True)
class Gaussian:
    mean: np.ndarray
    factor: np.ndarray  # inverse of the covariance's Cholesky factor
    offset: float  # log-prior less half the log-determinant

    def density(self, rows: np.ndarray) -> np.ndarray:
        return self.offset - 0.5 * np.square((rows - self.mean) @ self.factor.T).sum(1)


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussians; without one of them, every score is ``share``."""

    low: Gaussian | None
    high: Gaussian | None
    share: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.share)
        return 1 / (1 + np.exp(np.clip(self.low.density(rows) - self.high.density(rows), -30, 30)))


def held_out(key: str = "doc_id"):
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def fit_discriminant(statistics: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                     column: str = "statistics", shrinkage: float = 0.3) -> Discriminant:
    """Fit on all rows of ``statistics`` that have a label and aren't held out.

    ``labels``: (key, label 0 or 1); several labels of one key count as their majority, a tie as 1;
    null keys and labels are ignored. Only sums over the rows come to the driver. ``shrinkage`` is
    the weight of the diagonal; a tenth of it goes to the mean variance on all axes.
    """
    known = (labels.filter(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg((F.avg(label) >= 0.5).cast("int").alias("_label")))
    rows = statistics.filter(~held_out(key)).join(known, F.col(key) == F.col("_key")).select("_label", column)
    width = len(STATISTICS)

    def moments(batches):
        total = np.zeros((2, width + 1, width + 1))
        for batch in batches:
            group = batch.column(0).to_numpy()
            values = np.c_[np.ones(len(group)), batch.column(1).flatten().to_numpy().reshape(-1, width)]
            for k in (0, 1):
                total[k] += values[group == k].T @ values[group == k]
        at = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "value"])

    sums = np.zeros(2 * (width + 1) ** 2)
    for at, value in rows.mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        sums[at] = value
    sums = sums.reshape(2, width + 1, width + 1)
    count = sums[:, 0, 0]

    def gaussian(total: np.ndarray) -> Gaussian | None:
        n = total[0, 0]
        if n < 2:
            return None
        mean = total[0, 1:] / n
        covariance = total[1:, 1:] / n - np.outer(mean, mean)
        spread = np.diag(np.diag(covariance))
        covariance = (1 - shrinkage) * covariance + 0.9 * shrinkage * spread + (0.1 * shrinkage * np.trace(spread) / width + 1e-6) * np.eye(width)
        factor = np.linalg.inv(np.linalg.cholesky(covariance))
        return Gaussian(mean, factor, float(np.log(n / count.sum()) + np.log(np.diag(factor)).sum()))

    return Discriminant(gaussian(sums[0]), gaussian(sums[1]), float((count[1] + 1) / (count.sum() + 2)) if count.sum() else 1.0)


def with_score(rows: DataFrame, model: Discriminant, column: str = "statistics", into: str = "score") -> DataFrame:
    """``rows`` with the score of their statistics, from 0 to 1: higher means label 1 is likelier."""
    def compute():
        return lambda values: [pa.array(model.score(values.flatten().to_numpy().reshape(-1, len(STATISTICS))))]
    return with_computed(rows, column, {into: "double"}, compute)
