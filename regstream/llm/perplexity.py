"""Quality rules: repetition and length checks, then bands of character n-gram perplexity per language.

The language model has modified Kneser-Ney smoothing over n-grams of the texts'
own bytes. Spark counts, for each language, how many documents have each n-gram,
among those that pass the base rules and hold few symbols. Each n-gram counts for
one document less, so that no document vouches for itself. What only one document has then counts for none and
is not kept. A model is a sorted array of n-grams for each order; it grows with
the n-grams that the corpus shares, and every Python worker holds it.
A document is rejected when its perplexity lies outside the band that its own
language's documents set: the quartiles, widened by `reach` times their
distance and, as short texts vary more, by one over the root of the text's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.textbatch import WHITE, Texts, hash_pieces, mix, repeated, slices, windows
from regstream.sources.tables import read_table

ORDER = 5
STRETCH = 128  # bytes that are taken to be in one language
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def repetition(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them lie in repeated passages of eight words or more."""
    starts, lengths = texts.words()
    owner = texts.of(starts)
    hashes, first = windows(hash_pieces(texts.bytes, starts, lengths), owner, 8)
    first = first[repeated(mix(hashes + owner[first].astype(np.uint64)))]
    change = np.bincount(first, minlength=len(starts) + 8) - np.bincount(first + 8, minlength=len(starts) + 8)
    return texts.tally(starts), np.bincount(owner[np.cumsum(change)[: len(starts)] > 0], minlength=texts.count)


def fails_base(n_words, n_repeat_words):
    """Under 20 words, or over 30 % of them in repeated passages; for arrays and columns."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def n_symbols(texts: Texts) -> np.ndarray:
    return np.add.reduceat(SYMBOLS[texts.bytes], texts.starts, dtype=np.int64)


def teaches(texts: Texts) -> np.ndarray:
    """Marks the texts that the language models learn from: they pass the base rules and have under one symbol in ten words."""
    n_words, n_repeat_words = repetition(texts)
    return ~fails_base(n_words, n_repeat_words) & (10 * n_symbols(texts) < n_words)


def text_rules(texts: Texts) -> dict[str, np.ndarray]:
    """Size and repetition figures of each text."""
    starts, _ = texts.words()
    n_words, n_repeat_words = repetition(texts)
    white, continued = WHITE[texts.bytes], (texts.bytes & 0xC0) == 0x80
    out = {"n_words": n_words, "word_chars": np.add.reduceat(~white & ~continued, texts.starts, dtype=np.int64)}
    out["n_symbols"] = n_symbols(texts)

    line_starts, line_lengths = texts.lines()
    with_word = np.diff(np.searchsorted(starts, np.append(line_starts, len(texts.bytes)))) > 0
    line_starts, line_lengths = line_starts[with_word], line_lengths[with_word]
    line_owner = texts.of(line_starts)
    lines = mix(hash_pieces(texts.bytes, line_starts, line_lengths) + line_owner.astype(np.uint64))
    _, firsts = np.unique(lines, return_index=True)
    tally = lambda rows: np.bincount(rows, minlength=texts.count)
    out["n_dup_lines"] = tally(line_owner) - tally(line_owner[firsts])

    out["n_repeat_words"] = n_repeat_words
    return out


def _last(grams: np.ndarray, order: int) -> np.ndarray:
    """The last `order` bytes of packed n-grams."""
    return grams & ((1 << 8 * order) - 1)


def _packed(texts: Texts) -> np.ndarray:
    """The n-gram that ends at each byte; a text starts as if after zero bytes."""
    codes = texts.bytes.astype(np.int64)
    grams = codes.copy()
    for back in range(1, ORDER):
        grams[back:] |= codes[:-back] << (8 * back)
    for after in range(ORDER - 1):  # no n-gram reaches into the text before
        at = texts.starts + after
        at = at[at <= texts.ends]
        grams[at] = _last(grams[at], after + 1)
    return grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict = {}
    for batch in slices(batches):
        langs = batch.column("lang")
        for lang in set(langs.to_pylist()):
            column = batch.column("text").filter(pc.equal(langs, lang) if lang is not None else langs.is_null())
            column = column.filter(pa.array(teaches(Texts(column))))
            if not len(column):
                continue
            texts = Texts(column)
            at, found = pd.factorize(_packed(texts))
            owner = np.repeat(np.arange(texts.count), texts.ends - texts.starts + 1)
            n = np.bincount(pd.unique(owner * len(found) + at) % len(found), minlength=len(found))
            before, m = totals.get(lang, (found[:0], n[:0]))
            at, grams = pd.factorize(np.concatenate([before, found]))
            totals[lang] = grams, np.bincount(at, np.concatenate([m, n]), len(grams)).astype(np.int64)
    for lang, (grams, n) in totals.items():
        yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


def count_grams(documents: DataFrame) -> DataFrame:
    """How many documents beside one have each n-gram, per language, among those that teach: lang, gram, n."""
    counts = documents.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg((F.sum("n") - 1).alias("n")).where("n > 0")


def _discounts(counts: np.ndarray) -> np.ndarray:
    """The three discounts of modified Kneser-Ney smoothing, by count 0, 1, 2 and 3 or more."""
    n = [np.count_nonzero(counts == k) for k in range(1, 5)]
    if min(n) == 0:
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in an ascending array, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


class KneserNey:
    """Log probabilities of the last byte of n-grams after the others.

    Each order has its n-grams in ascending order with their values, and their
    contexts with what these leave to the order below.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.orders: list = []
        for order in range(1, ORDER + 1):
            if order == ORDER:
                own, n = grams, counts
            else:  # how many different bytes precede the shorter n-gram
                own, n = np.unique(_last(np.unique(_last(grams, order + 1)), order), return_counts=True)
            contexts, at = np.unique(own >> 8, return_inverse=True)
            cut = _discounts(n)[np.minimum(n, 3)]
            total = np.bincount(at, n)
            rest = np.bincount(at, cut) / total
            values = np.log((n - cut) / total[at] + rest[at] * np.exp(self.logs(own)))
            self.orders.append((own, values.astype(np.float32), contexts, np.log(rest).astype(np.float32)))

    def logs(self, grams: np.ndarray) -> np.ndarray:
        """By the longest end of each n-gram that is known."""
        out, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for order in range(len(self.orders), 0, -1):
            own, values, contexts, rest = self.orders[order - 1]
            ends = _last(grams[open_], order)
            at, known = _find(own, ends)
            out[open_[known]] += values[at[known]]
            open_, ends = open_[~known], ends[~known]
            at, known = _find(contexts, ends >> 8)
            out[open_[known]] += rest[at[known]]
        out[open_] -= np.log(256)
        return out


def mean_log(models: dict, texts: Texts) -> np.ndarray:
    """Mean log probability of each text's bytes, every stretch of it under the language that fits it best.

    A sound text in two languages so gets no worse a value than its halves would.
    """
    at, grams = pd.factorize(_packed(texts))
    order = np.argsort(grams)  # ascending n-grams are found faster
    place = np.empty(len(grams), np.int64)
    place[order] = np.arange(len(grams))
    at, grams = place[at], grams[order]
    sizes = texts.ends - texts.starts + 1
    pieces = -(-sizes // STRETCH)
    first = np.cumsum(pieces) - pieces
    starts = np.repeat(texts.starts, pieces) + STRETCH * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    best = np.max([np.add.reduceat(model.logs(grams)[at], starts) for model in models.values()], axis=0)
    return np.add.reduceat(best, first) / sizes


def _models(counts: DataFrame) -> dict:
    """One model for each language; one that knows nothing if there is none."""
    grams = counts.orderBy("lang", "gram").toArrow()
    langs = grams.column("lang").to_pandas()
    out = {}
    for lang in langs.unique():
        own = (langs.isna() if lang is None else langs == lang).to_numpy()
        out[lang] = KneserNey(grams.column("gram").to_numpy()[own], grams.column("n").to_numpy()[own])
    return out or {None: KneserNey(np.zeros(0, np.int64), np.zeros(0, np.int64))}


def perplexities(documents: DataFrame, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Text rules and the perplexity of each whole text."""
    models = _models(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rules = text_rules(texts := Texts(batch.column("text")))
            yield pa.record_batch([batch.column(key), batch.column("lang"), *(pa.array(x.astype(np.int64)) for x in rules.values()), pa.array(np.exp(-mean_log(models, texts)))], [key, "lang", *rules, "perplexity"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "lang", "text").mapInArrow(
        score, f"{key} {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, perplexity double")


def quality_rules(documents: DataFrame, key: str = "doc_id", reach: float = 3.0) -> DataFrame:
    """One row for each row of `documents` (key, text, lang): its figures and whether it is kept.

    `base_failed` marks texts of under 20 words or with over 30 % of their words
    in repeated passages; they set no band. A NULL or empty text has no words and
    fails; a NULL `lang` is a language of its own; equal rows get equal results;
    no documents give no rows. Other columns are ignored.
    """
    scored = perplexities(documents, count_grams(documents), key)
    scored = scored.withColumn("base_failed", fails_base(F.col("n_words"), F.col("n_repeat_words")))
    quartiles = F.percentile_approx(F.when(~F.col("base_failed"), F.log("perplexity")), [0.25, 0.75], 1000)
    bands = scored.groupBy("lang").agg(quartiles.alias("q")).collect()  # a row for each language
    within = F.lit(False)
    for lang, q in bands:
        if q:
            wide = reach * max(q[1] - q[0], 0.01) + 1 / F.sqrt(F.col("word_chars") + 1)
            within |= F.col("lang").eqNullSafe(F.lit(lang)) & F.log("perplexity").between(q[0] - wide, q[1] + wide)
    return scored.withColumn("kept", ~F.col("base_failed") & within)


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule figures, perplexity and verdict of every document."""
    return quality_rules(read_table(spark, base, "documents"))
