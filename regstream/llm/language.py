"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a language's
sample text. The fewer phrases, weighed by what pointing at one in the sample
costs, the closer the text is to the language. The samples are indexed as
suffix automata, which tell at each character whether the phrase goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.textbatch import Texts, slices
from regstream.llm.training import held_out
from regstream.sources.tables import read_table

PIECE = 512  # bytes parsed in step with other pieces; a phrase ends where its piece does
FOLD = np.arange(256)
FOLD[:128] = 32
FOLD[97:123] = np.arange(97, 123)
FOLD[65:91] = np.arange(97, 123)


class SuffixAutomaton:
    """Transitions from the start state 1 along every substring of the sample; state 0 means that there is none."""

    def __init__(self, sample: bytes):
        text = FOLD[np.frombuffer(sample, np.uint8)]
        symbols = np.unique(text)
        self.code = np.full(257, len(symbols), np.int64)  # a byte that the sample lacks
        self.code[symbols] = np.arange(len(symbols))
        self.code[256] = len(symbols) + 1  # padding: stay
        follow: list[dict[int, int]] = [{}, {}]
        link, length, last = [0, 0], [0, 0], 1
        for c in self.code[text].tolist():
            new = len(follow)
            follow.append({})
            length.append(length[last] + 1)
            link.append(1)
            at = last
            while at and c not in follow[at]:
                follow[at][c] = new
                at = link[at]
            if at:
                to = follow[at][c]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(follow)
                    follow.append(dict(follow[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    while at and follow[at].get(c) == to:
                        follow[at][c] = copy
                        at = link[at]
                    link[to] = link[new] = copy
            last = new
        self.next = np.zeros((len(follow), len(symbols) + 2), np.int32)
        for state, steps in enumerate(follow):
            self.next[state, list(steps)] = list(steps.values())
        self.next[:, -1] = np.arange(len(follow))
        self.restart = np.maximum(self.next[1], 1)
        self.cost = np.log2(len(text) + 2)

    def phrases(self, pieces: np.ndarray) -> np.ndarray:
        """Phrases that end within each column of `pieces` (bytes, 256 for padding)."""
        width = self.next.shape[1]
        follow, state = self.next.ravel(), np.ones(pieces.shape[1], np.int64)
        ended = np.zeros(pieces.shape[1], np.int64)
        for codes in self.code[pieces]:
            new = follow[state * width + codes]
            stop = new == 0
            ended += stop
            state = np.where(stop, self.restart[codes], new)
        return ended


def language_samples(documents: DataFrame, size: int) -> dict[str, bytes]:
    """Up to `size` bytes of whole texts of each language, or the start of one where none is as short.

    About a hundred different texts a language, those with the least hashes, come to the driver.
    """
    known = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    counts = known.select("lang", order.alias("order")).distinct().groupBy("lang").count().orderBy("lang").collect()
    below = F.lit(0)
    for lang, n in counts:
        below = F.when(F.col("lang") == lang, F.lit((1 << 62) * min(120, n) // n)).otherwise(below)
    short = F.when(F.octet_length("text") <= size, F.col("text")).otherwise(F.substring("text", 1, size))
    chosen = known.where(order < below).select("lang", short.alias("text"), order.alias("order"))
    rows = sorted(chosen.distinct().collect(), key=lambda r: (r.lang, len(r.text.encode()) >= size, r.order, r.text))
    out = {lang: b"" for lang, _ in counts}
    for lang, text, _ in rows:
        data = text.encode()
        if not out[lang] or len(out[lang]) + len(data) < size:
            out[lang] += data[:size] + b"\n"
    return {lang: text for lang, text in out.items() if text}


def identify_language(documents: DataFrame, samples: dict[str, bytes], key: str = "doc_id") -> DataFrame:
    """One row for each row of `documents`: key, lang_pred, score (0 to 1, how far the next language is behind).

    A NULL text, or one without a letter, is `und` with score 0, and so is every
    text when no language has a sample; equal texts get equal results; ties go to
    the first language in order; no documents give no rows.
    """
    automata = {lang: SuffixAutomaton(text) for lang, text in sorted(samples.items())}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*automata, "und"], object)
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            sizes = texts.ends - texts.starts + 1
            pieces = -(-sizes // PIECE)
            owner = np.repeat(np.arange(texts.count), pieces)
            within = PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            at = np.arange(PIECE)[:, None] + (texts.starts[owner] + within)
            folded = np.append(FOLD[texts.bytes], 256)
            grid = folded[np.where(np.arange(PIECE)[:, None] + within < sizes[owner], at, len(texts.bytes))]
            costs = np.array([np.bincount(owner, a.phrases(grid) + 1, texts.count) * a.cost for a in automata.values()]).reshape(-1, texts.count)
            ordered = np.sort(np.vstack([costs, np.full((2, texts.count), np.inf)]), axis=0)
            letters = batch.column("letters").to_numpy(zero_copy_only=False) & (len(automata) > 0)
            best = np.where(letters, np.argmin(np.vstack([costs, np.full(texts.count, np.inf)]), axis=0), len(automata))
            score = np.where(letters, 1 - np.where(np.isfinite(ordered[0]), ordered[0], 0) / ordered[1], 0)
            yield pa.record_batch([batch.column(key), pa.array(names[best], pa.string()), pa.array(score)], [key, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select(key, "text", letters.alias("letters")).mapInArrow(
        parse, f"{key} {documents.schema[key].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str, size: int = 40_000) -> DataFrame:
    """Language of every document by automata over the texts of two thirds of the documents with a known language."""
    documents = read_table(spark, base, "documents")
    held = held_out("doc_id", 3, 1)
    found = identify_language(documents, language_samples(documents.where(~held), size))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
