"""Toxicity: a linear classifier of character n-grams scaled by naive Bayes log-count ratios.

A feature is the presence of an n-gram (three to six lower-case bytes, hashed)
in the text. Spark counts each n-gram's labelled documents per class; the log
ratio of the two smoothed rates scales the feature. Logistic regression over
the scaled features then learns how far to trust each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.textbatch import Texts, slices
from regstream.llm.training import held_out, labelled_sample, sigmoid
from regstream.sources.tables import read_table

BITS = 20
SIZES = (3, 4, 5, 6)
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)


def _grams(texts: Texts) -> Iterator[np.ndarray]:
    """For each size, the bucket of the n-gram at every byte; -1 where it would leave the text."""
    codes = LOWER[texts.bytes]
    packed = codes.copy()
    for n in range(2, SIZES[-1] + 1):
        packed[: -n + 1] |= codes[n - 1 :] << np.uint64(8 * (n - 1))
        if n in SIZES:
            buckets = ((packed + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int32)
            for back in range(n - 1):
                buckets[np.maximum(texts.ends - back, 0)] = -1
            yield buckets


def _present(texts: Texts, number: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's features, once each: text and feature. `number` maps buckets to features, its last entry to none."""
    pairs = []
    for buckets in _grams(texts):
        features = number[buckets]
        at = np.flatnonzero(features >= 0)
        pairs.append(texts.of(at) * size + features[at])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // size, pairs % size


def log_count_ratios(sample: DataFrame, features: int, least: int = 5) -> DataFrame:
    """The `features` n-gram buckets whose rates in the classes differ most surely: bucket, ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        number = np.append(np.arange(1 << BITS), -1)
        for batch in slices(batches):
            owner, bucket = _present(Texts(batch.column("text")), number, 1 << BITS)
            toxic = batch.column("label").to_numpy()[owner] == 1
            totals[0] += np.bincount(bucket[~toxic], minlength=1 << BITS)
            totals[1] += np.bincount(bucket[toxic], minlength=1 << BITS)
        found = np.flatnonzero(totals.sum(0))
        yield pa.record_batch([pa.array(x) for x in (found, totals[1, found], totals[0, found])], ["bucket", "toxic", "clean"])

    sizes = sample.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("all_toxic"), F.coalesce(F.sum(1 - F.col("label")), F.lit(0)).alias("all_clean"))
    counts = (sample.select("label", "text").mapInArrow(count, "bucket long, toxic long, clean long")
              .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= least))
    ratio = F.log((F.col("toxic") + 1) / (F.col("all_toxic") + 2)) - F.log((F.col("clean") + 1) / (F.col("all_clean") + 2))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    return (counts.join(F.broadcast(sizes)).select("bucket", ratio.alias("ratio"), F.abs(ratio / spread).alias("surety"))
            .orderBy(F.desc("surety"), "bucket").limit(features).select("bucket", "ratio"))


def _regression(rows: np.ndarray, columns: np.ndarray, ratios: np.ndarray, labels: np.ndarray, ridge: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of the logistic regression on present features, each worth its ratio (Adam, whole batches)."""
    weights = np.zeros(len(ratios) + 1)
    weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    first, second, values = np.zeros_like(weights), np.zeros_like(weights), ratios[columns]
    for step in range(1, steps + 1):
        error = sigmoid(np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]) - labels
        slope = np.append(np.bincount(columns, values * error[rows], len(ratios)), error.sum()) / max(len(labels), 1) + ridge * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1] * ratios, float(weights[-1])


def fit(sample: DataFrame, features: int = 4096) -> tuple[np.ndarray, np.ndarray, float]:
    """Model from (label, text) rows: feature number of each bucket, weight of each feature, intercept."""
    sample = sample.select("label", "text").persist()
    try:
        table = log_count_ratios(sample, features).toArrow()
        ratios = table.column("ratio").to_numpy()
        number = np.full((1 << BITS) + 1, -1, np.int32)
        number[table.column("bucket").to_numpy()] = np.arange(len(ratios))

        def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                owner, feature = _present(Texts(batch.column("text")), number, max(len(ratios), 1))
                offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([batch.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))], ["label", "features"])

        rows = sample.mapInArrow(extract, "label int, features array<int>").toArrow().combine_chunks()
    finally:
        sample.unpersist()
    if not rows.num_rows:
        return number, np.zeros(len(ratios)), 0.0
    lists = rows.column("features").combine_chunks()
    owner = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
    weights, intercept = _regression(owner, lists.flatten().to_numpy(), ratios, rows.column("label").to_numpy())
    return number, weights, intercept


Model = tuple[np.ndarray, np.ndarray, float]


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    number, weights, intercept = model
    owner, feature = _present(Texts(texts), number, max(len(weights), 1))
    return sigmoid(np.bincount(owner, weights[feature] if len(feature) else None, len(texts)) + intercept)


def score_toxicity(documents: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """The probability that each whole text is toxic: key, score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column(key), pa.array(_scores(batch.column("text"), model))], [key, "score"])

    return documents.select(key, "text").mapInArrow(score, f"{key} {documents.schema[key].dataType.simpleString()}, score double")


def clean_documents(documents: DataFrame, labels: DataFrame, per_class: int = 5000, key: str = "doc_id") -> DataFrame:
    """The documents that are not predicted to be toxic, with all their columns."""
    model = fit(labelled_sample(documents, labels, "toxic", per_class, key))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_scores(batch.column("text"), model) < 0.5))

    return documents.mapInArrow(keep, documents.schema)


def toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 5000, key: str = "doc_id") -> DataFrame:
    """One row for each row of `documents`: key, held_out, score (0 to 1) and predicted (1 if score >= 0.5).

    The model is fitted on at most `per_class` labelled documents of either class,
    none of them held out. A NULL text is scored as an empty one, by the intercept;
    without usable labels every score is 0.5 or the intercept's; equal texts get
    equal scores; no documents give no rows. Other columns are ignored.
    """
    scored = score_toxicity(documents, fit(labelled_sample(documents, labels, "toxic", per_class, key)), key)
    return scored.select(key, held_out(key).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
