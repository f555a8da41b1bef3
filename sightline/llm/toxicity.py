"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

A text's features are its distinct words and word beginnings, hashed to a fixed
range.  One weight per feature is shared by all grades; ordered thresholds turn the
weighted sum into P(grade > k), and their sum over k is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.phrases import split_closed
from sightline.llm.store import fresh
from sightline.llm.words import KEEP_BYTES, Words, mix, slices

FEATURE_BITS = 20
BEGINNINGS = (4, 5)          # bytes of a word that also make a feature
ROWS_PER_CLASS = 3_000       # the model is fitted on at most so many toxic and other rows
LEAST_ROWS = 5               # training rows that must share a feature,
LEAST_EVIDENCE = 5.0         # and standard deviations by which its share must differ between toxic and other rows
GRADES = 3                   # 0 harmless, 1 mild, 2 severe
REJECT_AT = 0.5              # expected severity from which a document counts as toxic


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of each distinct feature of each text, ordered by text."""
    whole = words.hashes()
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    length, head = words.ends - words.starts, eight[words.starts]
    keys, owner = [whole], words.owner.astype(np.uint64)
    owners = [owner]
    for size in BEGINNINGS:
        long = length > size
        keys.append(mix((head[long] & KEEP_BYTES[size]) + np.uint64(size)))
        owners.append(owner[long])
    feature = np.concatenate(keys) >> np.uint64(64 - FEATURE_BITS)
    both = np.unique((np.concatenate(owners) << np.uint64(FEATURE_BITS)) | feature)
    return (both >> np.uint64(FEATURE_BITS)).astype(np.int64), (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


@dataclass
class SeverityModel:
    """P(grade > k) = logistic(weights of the text's features - thresholds[k])."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - total[:, None], -40, 40)))

    def severity(self, texts: pa.Array) -> np.ndarray:
        """Expected grade of each text of a slice."""
        words = split_closed(texts)
        text, feature = text_features(words)
        table = np.zeros(1 << FEATURE_BITS)
        table[self.features] = self.weights
        return self.above(np.bincount(text, table[feature], minlength=len(texts))).sum(1)


def telling_features(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features are clearly more, or less, frequent in toxic rows than in others;
    the rest would add up to noise in long texts."""
    size = int(columns.max()) + 1 if len(columns) else 1
    one, zero = (np.bincount(columns[toxic[rows] == c], minlength=size) for c in (1, 0))
    n_one, n_zero = max(1, int(np.sum(toxic == 1))), max(1, int(np.sum(toxic == 0)))
    share = (one + zero) / (n_one + n_zero)
    spread = np.sqrt(share * (1 - share) * (1 / n_one + 1 / n_zero)) + 1e-12
    return (one + zero >= LEAST_ROWS) & (np.abs(one / n_one - zero / n_zero) >= LEAST_EVIDENCE * spread)


def severity_grades(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Ordinal grades from yes/no labels.

    Harmless rows get 0.  Toxic rows are spread evenly over the higher grades by how
    many of their features are typical of toxic rows (at least ten times as frequent
    there), ties in the lower grade.
    """
    size = int(columns.max()) + 1 if len(columns) else 1
    share = [(np.bincount(columns[toxic[rows] == c], minlength=size) + 0.1) / (np.sum(toxic == c) + 0.2) for c in (0, 1)]
    typical = (share[1] > 10 * share[0]) & (share[1] > 0.01)
    strength = np.bincount(rows[typical[columns]], minlength=len(toxic))
    cuts = np.quantile(strength[toxic == 1], np.arange(1, grades - 1) / (grades - 1)) if toxic.any() else []
    return np.where(toxic == 1, 1 + np.searchsorted(cuts, strength, "left"), 0)


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, levels: int = GRADES, rounds: int = 400,
        rate: float = 0.1, sparsity: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by proximal gradient steps with step sizes per weight.

    rows and columns name the features present; classes count alike, and small
    weights are pulled to zero.
    """
    n_rows, size = len(grades), int(columns.max()) + 1 if len(columns) else 1
    goal = (grades[:, None] > np.arange(levels - 1)[None, :]).astype(float)
    present = np.bincount(grades, minlength=levels)
    balance = (n_rows / (np.maximum(present, 1) * np.count_nonzero(present)))[grades] / n_rows
    weights, gaps = np.zeros(size), np.zeros(levels - 1)  # thresholds: gaps[0], then gaps[0] + exp(gaps[1]), ...
    seen_w, seen_g = np.full(size, 1e-8), np.full(levels - 1, 1e-8)
    for _ in range(rounds):
        thresholds = gaps[0] + np.concatenate([[0], np.cumsum(np.exp(gaps[1:]))])
        total = np.bincount(rows, weights[columns], minlength=n_rows)
        error = (1 / (1 + np.exp(np.clip(thresholds - total[:, None], -40, 40))) - goal) * balance[:, None]
        slope = np.bincount(columns, error.sum(1)[rows], minlength=size)
        down = -error.sum(0)
        slope_g = np.concatenate([[down.sum()], [down[k:].sum() * np.exp(gaps[k]) for k in range(1, levels - 1)]])
        seen_w += slope**2
        seen_g += slope_g**2
        step = rate / np.sqrt(seen_w)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        gaps -= rate * slope_g / np.sqrt(seen_g)
    return weights, gaps[0] + np.concatenate([[0], np.cumsum(np.exp(gaps[1:]))])


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> SeverityModel:
    """Fit on a fixed sample of labelled documents, at most rows_per_class of either label.

    Documents labelled both ways count as toxic; labels without a document, or null,
    are ignored.  Without toxic rows the model rates every text 0.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    # At most 2 * rows_per_class ids are broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                text, feature = text_features(split_closed(texts))
                ends = np.searchsorted(text, np.arange(len(texts) + 1))
                packed = [feature[a:b].astype("<i4").tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(at, len(texts)), pa.array(packed, pa.binary())], ["toxic", "features"])
                at += len(texts)

    toxic, columns = [], []
    for row in sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(features, "toxic int, features binary").toLocalIterator():
        toxic.append(row.toxic)
        columns.append(np.frombuffer(row.features, "<i4"))
    if not any(toxic):
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(GRADES - 1, 40.0))
    rows, columns = np.repeat(np.arange(len(columns)), [len(c) for c in columns]), np.concatenate(columns)
    toxic = np.array(toxic)
    telling = telling_features(rows, columns, toxic)
    rows, columns = rows[telling[columns]], columns[telling[columns]]
    names, columns = np.unique(columns, return_inverse=True)
    weights, thresholds = fit(rows, columns, severity_grades(rows, columns, toxic))
    kept = np.flatnonzero(weights)
    return SeverityModel(names[kept], weights[kept], thresholds)


def rate(docs: DataFrame, model: SeverityModel, column: str = "expected_severity") -> DataFrame:
    """docs with the expected severity (0 to GRADES - 1) in a column; a null or empty text has 0."""

    def severity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0.0, model.severity(texts)) for texts in slices(batch)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(column, F.arrow_udf(severity, "double")("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, columns unchanged."""
    column = fresh(docs, "expected_severity")
    return rate(docs, train(docs, labels), column).where(F.col(column) < REJECT_AT).drop(column)


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Expected severity, grade and verdict of every document."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    rated = rate(docs, train(docs, spark.read.parquet(f"{path}/labels.parquet")))
    return rated.select("doc_id", "expected_severity", F.round("expected_severity").cast("int").alias("grade"),
                        (F.col("expected_severity") >= REJECT_AT).alias("toxic"))
