"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and so have the few
pairs of features that interact most. Cyclic boosting fits the tables: in every
round each of them takes a small step by a shallow tree over its own bins.
A score is the sum of the table entries that a text's bins point at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.perplexity import text_rules
from regstream.llm.textbatch import Texts, hash_pieces, slices
from regstream.llm.training import held_out, labelled_sample, sigmoid
from regstream.sources.tables import read_table

MARKS = {"capitals": range(65, 91), "digits": range(48, 58), "bars": b"|", "exclamations": b"!", "stops": b".,;:?", "brackets": b"<>{}[]()=\"'", "symbols": b"#*$%&@~^_+/\\"}
FEATURES = ("words", "word_length", "repeated_words", "repeated_lines", "doubled_words", "distinct_words", *MARKS)


def features(texts: Texts) -> np.ndarray:
    """A row of figures for each text, all shares or means but the logarithm of its size."""
    rules = text_rules(texts)
    words, chars = np.maximum(rules["n_words"], 1), np.maximum(rules["word_chars"], 1)
    starts, lengths = texts.words()
    owner, hashes = texts.of(starts), hash_pieces(texts.bytes, starts, lengths)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    own = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    tally = lambda rows: np.bincount(rows, minlength=texts.count)
    columns = [np.log1p(rules["n_words"]), rules["word_chars"] / words, rules["n_repeat_words"] / words, rules["n_dup_lines"] / words,
               tally(owner[same]) / words, tally((own >> np.uint64(40)).astype(np.int64)) / np.sqrt(words)]
    for marks in MARKS.values():
        is_mark = np.isin(np.arange(256), list(marks))
        columns.append(np.add.reduceat(is_mark[texts.bytes], texts.starts, dtype=np.int64) / chars)
    return np.column_stack(columns)


def _step(slope: np.ndarray, weight: np.ndarray, depth: int = 2, ridge: float = 5.0) -> np.ndarray:
    """Values of a shallow tree over ordered bins, given each bin's summed gradient and curvature."""
    value = np.full(len(slope), -slope.sum() / (weight.sum() + ridge))
    if depth and len(slope) > 1:
        left, below = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = left**2 / (below + ridge) + (slope.sum() - left) ** 2 / (weight.sum() - below + ridge)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > slope.sum() ** 2 / (weight.sum() + ridge) + 1e-9:
            value[:cut], value[cut:] = _step(slope[:cut], weight[:cut], depth - 1), _step(slope[cut:], weight[cut:], depth - 1)
    return value


def _quadrants(slope: np.ndarray, weight: np.ndarray, ridge: float = 5.0) -> tuple[np.ndarray, float]:
    """Values of the best tree that cuts each of two features once, and its gain."""
    sums = []
    for grid in (slope, weight):
        low = grid.cumsum(0).cumsum(1)
        a = low[:-1, :-1]
        b, c = low[:-1, -1:] - a, low[-1:, :-1] - a
        sums.append(np.stack([a, b, c, low[-1, -1] - a - b - c]))
    gain = (sums[0] ** 2 / (sums[1] + ridge)).sum(0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    a, b, c, d = -sums[0][:, i, j] / (sums[1][:, i, j] + ridge)
    value = np.full(slope.shape, d)
    value[: i + 1, : j + 1], value[: i + 1, j + 1 :], value[i + 1 :, : j + 1] = a, b, c
    return value, float(gain[i, j])


class AdditiveModel:
    """Lookup tables of features and pairs, fitted to rows of features and labels 0 and 1."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.1, pairs: int = 6):
        quantiles = np.arange(1, bins) / bins
        self.cuts = [np.unique(np.quantile(column, quantiles)) for column in rows.T] if len(rows) else [np.zeros(0)] * len(FEATURES)
        self.tables = [np.zeros(len(cuts) + 1) for cuts in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        self.intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(rows):
            return
        at = self._bins(rows)
        total = np.full(len(rows), self.intercept)

        def gradient(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = sigmoid(total)
            return np.bincount(where, p - labels, size), np.bincount(where, p * (1 - p), size)

        for _ in range(rounds):
            for k, table in enumerate(self.tables):
                step = rate * _step(*gradient(at[k], len(table)))
                table += step
                total += step[at[k]]
        flat = lambda i, j: at[i] * len(self.tables[j]) + at[j]
        grids = {(i, j): (len(self.tables[i]), len(self.tables[j])) for i, j in combinations(range(len(self.tables)), 2)}
        grids = {ij: shape for ij, shape in grids.items() if min(shape) > 1}
        fresh = lambda ij: _quadrants(*(x.reshape(grids[ij]) for x in gradient(flat(*ij), int(np.prod(grids[ij])))))
        chosen = sorted(grids, key=lambda ij: -fresh(ij)[1])[:pairs]
        self.pairs = {ij: np.zeros(grids[ij]) for ij in chosen}
        for _ in range(rounds // 3):
            for ij, table in self.pairs.items():
                step = rate * fresh(ij)[0]
                table += step
                total += step.ravel()[flat(*ij)]

    def _bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, column, side="right") for cuts, column in zip(self.cuts, rows.T, strict=True)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        at = self._bins(rows)
        total = self.intercept + sum(table[i] for table, i in zip(self.tables, at, strict=True))
        return sigmoid(total + sum(table[at[i], at[j]] for (i, j), table in self.pairs.items()))


def fit(sample: DataFrame) -> AdditiveModel:
    """Model from (label, text) rows; only their features reach the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("label"), *map(pa.array, features(Texts(batch.column("text"))).T)], ["label", *FEATURES])

    rows = sample.select("label", "text").mapInArrow(extract, "label int, " + ", ".join(f"{x} double" for x in FEATURES)).toPandas()
    rows = rows.sort_values(list(rows.columns))
    return AdditiveModel(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float))


def quality(documents: DataFrame, labels: DataFrame, per_class: int = 5000, threshold: float = 0.3, key: str = "doc_id") -> DataFrame:
    """One row for each row of `documents`: key, held_out, score (0 to 1) and predicted (1 if score >= `threshold`).

    The model is fitted on at most `per_class` labelled documents of either class,
    none of them held out. A NULL text is scored as an empty one; without usable
    labels every score is 0.5; equal texts get equal scores; no documents give no
    rows. Other columns are ignored.
    """
    model = fit(labelled_sample(documents, labels, "quality", per_class, key))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column(key), pa.array(model.score(features(Texts(batch.column("text")))))], [key, "score"])

    scored = documents.select(key, "text").mapInArrow(score, f"{key} {documents.schema[key].dataType.simpleString()}, score double")
    return scored.select(key, held_out(key).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
