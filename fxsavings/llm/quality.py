"""Document quality by a regularised quadratic discriminant.

Every text becomes a few statistics of its characters, words and repetitions,
transformed to be roughly normal.  Each class (quality 1 and 0) gets a mean and
a covariance, shrunk towards the pooled one and its diagonal.  The score of a
text is the probability of class 1, from the difference of the two classes'
log densities: Mahalanobis distances over Cholesky factors that are computed
once.

Learning takes sums over all labelled rows in Spark; only those sums reach the
driver.  Rows whose ``crc32(id as text) mod 5`` is 0 are held out of learning.

Defined results: null and blank texts are scored like any other (all their
statistics are those of an empty text); rows without a label, or with a label
other than 0 and 1, teach nothing; repeated labels count each time; without
labelled rows of both classes every score is the share of class 1 (1 without
any label).
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.llm.stages import read_table, stage

THRESHOLD = 0.3  # a text scored lower is predicted to be of class 0
SHRINKAGE = 0.1
_FOLDS = 5
FEATURES = ["words", "word_length", "capitals", "digits", "marks", "separators", "distinct", "stutter", "phrases", "lines"]

_CLASS = np.zeros((256, 4))
_CLASS[65:91, 0] = 1  # A-Z
_CLASS[48:58, 1] = 1  # 0-9
_CLASS[[ord(c) for c in "!#$%&*+=@^_~\\"], 2] = 1
_CLASS[[ord(c) for c in "|<>[]{}/"], 3] = 1


def statistics(text: str | None) -> np.ndarray:
    """The features of one text, in the order of ``FEATURES``."""
    data = (text or "").encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n = len(words)
    chars = max(1, len(data) - n)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS / chars
    triples = len(set(zip(words, words[1:], words[2:])))
    # Shares enter as logarithms, which spreads the small ones; the constants stand for "hardly any".
    return np.array(
        [
            np.log1p(n),
            np.log1p(chars / max(1, n)),
            *np.log(shares + 0.01),
            np.log((len(set(words)) + 1) / (n + 1)) / np.log(n + 2),
            np.log(sum(map(eq, words, words[1:])) / max(1, n) + 0.02),
            np.log(1 - triples / max(1, n - 2) + 0.02) if n > 2 else np.log(0.02),
            np.log(1 - len(set(lines)) / max(1, len(lines)) + 0.05) if lines else np.log(0.05),
        ]
    )


def _features(batches):
    for batch in batches:
        found = [statistics(t.as_py()) for t in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array([x.tolist() for x in found], pa.list_(pa.float64()))], names=["doc_id", "x"])


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features ``x`` of every row."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_features, "doc_id long, x array<double>")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept out of learning; one without id is."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % _FOLDS == 0


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log weights of classes 0 and 1."""

    share: float
    means: tuple = ()
    factors: tuple = ()
    weights: tuple = ()

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.means:
            return np.full(len(x), self.share)
        zero, one = (w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, w in zip(self.means, self.factors, self.weights))
        return 1 / (1 + np.exp(np.clip(zero - one, -700, 700)))


def fit(features: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Learn from all labelled rows that are not held out."""
    d = len(FEATURES)
    known = labels.select(F.col("doc_id").alias("labelled"), "quality").where("quality in (0, 1)").where(~held_out("labelled"))
    rows = features.join(known, features["doc_id"] == known["labelled"])
    x = [F.col("x")[i] for i in range(d)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    found = {r[0]: np.array(r[1:], float) for r in rows.groupBy("quality").agg(F.count("*"), *sums).collect()}
    counts = [found[k][0] if k in found else 0.0 for k in (0, 1)]
    if min(counts) < 2:
        return QuadraticDiscriminant(counts[1] / sum(counts) if sum(counts) else 1.0)
    means, spreads = [], []
    for k in (0, 1):
        mean, square = found[k][1 : d + 1] / counts[k], np.zeros((d, d))
        square[np.triu_indices(d)] = found[k][d + 1 :] / counts[k]
        means.append(mean)
        spreads.append(square + np.triu(square, 1).T - np.outer(mean, mean))
    pooled = (counts[0] * spreads[0] + counts[1] * spreads[1]) / sum(counts)
    target = 0.5 * pooled + 0.5 * np.diag(np.diag(pooled)) + 1e-4 * np.eye(d)
    lower = [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * target) for s in spreads]
    weights = tuple(float(np.log(n / sum(counts)) - np.log(np.diag(c)).sum()) for n, c in zip(counts, lower))
    return QuadraticDiscriminant(counts[1] / sum(counts), tuple(means), tuple(np.linalg.inv(c) for c in lower), weights)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and predicted class of every document."""
    features = stage(document_features(read_table(spark, tables_dir, "documents")), "quality-features")
    model = fit(features, read_table(spark, tables_dir, "labels"))

    def score(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    scored = features.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    model = fit(document_features(docs), labels)
    at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(at)]).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
