"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT = 5


def held_out(key: str, parts: int = HOLD_OUT, part: int = 0) -> Column:
    """True for the keys that are never trained on: one of `parts` parts by the key's CRC-32 as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """Up to `per_class` labelled documents of either class outside the held-out part: key, label, text.

    Which ones follows from a hash of the key. Keys without a label or a text are
    left out; of several labels the greater counts, and of several texts the first
    in order. The chosen keys are at most 2 * `per_class`, and so are broadcast.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
             .groupBy(key).agg(F.max(label).cast("int").alias("label")))
    order = [F.xxhash64(key), F.col(key)]
    chosen = known.where("label = 0").orderBy(*order).limit(per_class).union(known.where("label = 1").orderBy(*order).limit(per_class))
    texts = documents.where(F.col("text").isNotNull()).select(key, "text")
    return texts.join(F.broadcast(chosen), key).groupBy(key, "label").agg(F.min("text").alias("text"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
