"""Packing of token ids into training windows by the sum-of-squares rule.

Documents come one after the other and stay whole where they fit. Each goes into
the partly filled window, or a new one, whose change of level leaves the least sum
of squared counts of windows at every level. An array of these counts by level is
all that the choice reads. Documents longer than a window fill whole ones first.

Every few million tokens the emptiest windows still open are taken apart to fill up
the fullest, so all but one are full. A task's last window is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from regstream.llm.textbatch import WHITE, Texts, hash_pieces, slices
from regstream.sources.tables import read_table

WINDOW = 4096
END_OF_DOCUMENT = 2
BLOCK_TOKENS = 4 << 20  # read before the open windows are settled; bounds their memory
KNOWN_WORDS = 1 << 19  # remembered by a task; forgotten together when there are more
COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

Piece = tuple[int, int, np.ndarray]  # a document's place in the block, the ids before the piece, and its ids


def tokenized_apart(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 text in lower case, and the starts and lengths of pieces whose ids don't depend on what is around them.

    The tokenizer splits at white space and where letters begin or end, but for an apostrophe's
    ending. Characters before one beyond ASCII stay as they are, since it may combine with them.
    """
    ascii_next = np.append(data[1:] < 128, True)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90) & ascii_next)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    white = WHITE[data]
    between = (letter[:-1] != letter[1:]) & (data[:-1] < 128) & ascii_next[:-1] & (data[:-1] != 39)
    between |= white[:-1] != white[1:]
    edges = np.flatnonzero(np.concatenate([[True], between, [True]]))
    starts, lengths = edges[:-1], np.diff(edges)
    inside = ~white[starts]
    return data, starts[inside], lengths[inside]


class WordEncoder:
    """Ids of whole texts, looked up by pieces of about a word, each encoded once."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.model = self.tokenizer.model
        self.known: dict[int, list[int]] = {}

    def ids(self, piece: str) -> list[int]:
        if piece.isascii() and piece.isalpha():  # one word, on which the steps before the model change nothing
            return [token.id for token in self.model.tokenize(piece)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """For each text its ids and the end of the document."""
        texts = Texts(column)
        lower, starts, lengths = tokenized_apart(texts.bytes)
        code, words = pd.factorize(hash_pieces(lower, starts, lengths))
        first = np.empty(len(words), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        keys = words.tolist()
        fresh = [k for k, key in enumerate(keys) if key not in self.known]
        data = lower.tobytes()
        spans = zip(starts[first[fresh]].tolist(), lengths[first[fresh]].tolist(), strict=True)
        self.known.update((keys[k], self.ids(data[a : a + n].decode())) for k, (a, n) in zip(fresh, spans, strict=True))
        ids = [self.known[key] for key in keys]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        count = sizes[code]
        ends = np.append(0, np.cumsum(count))
        stream = flat[np.repeat((np.cumsum(sizes) - sizes)[code] - ends[:-1], count) + np.arange(ends[-1])]
        per_text = ends[np.append(0, np.cumsum(texts.tally(starts)))]
        stream = np.insert(stream, per_text[1:], END_OF_DOCUMENT)
        return np.split(stream, per_text[1:-1] + np.arange(1, texts.count)) if texts.count else []


class Packer:
    """Windows by level, and the sequences that are complete: lists of pieces."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]
        self.counts = np.zeros(window + 1, np.int64)
        self.done: list[list[Piece]] = []

    def level(self, size: int) -> int:
        """The level whose window takes `size` more ids at the least sum of squares; of equal ones the fullest."""
        before, after = self.counts[: self.window - size + 1], self.counts[size:]
        change = 2 * (after - before) + 2
        change[before == 0] = 4 * self.counts.max() + 4  # no such window
        change[0] = 2 * self.counts[size] + 1
        if before[-1]:
            change[-1] = 1 - 2 * before[-1]  # a full window is at no level
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, document: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        self.done.extend([(document, at, ids[at : at + self.window])] for at in range(0, whole, self.window))
        size = len(ids) - whole
        if size:
            level = self.level(size)
            pieces = []
            if level:
                pieces = self.open[level].pop()
                self.counts[level] -= 1
            pieces.append((document, whole, ids[whole:]))
            self.put(pieces, level + size)

    def put(self, pieces: list[Piece], level: int) -> None:
        if level == self.window:
            self.done.append(pieces)
        else:
            self.open[level].append(pieces)
            self.counts[level] += 1

    def settle(self) -> None:
        """Fill up the fullest open windows from the emptiest, so that at most one stays open."""
        windows = [(level, pieces) for level, own in enumerate(self.open) for pieces in own]
        for own in self.open:
            own.clear()
        self.counts[:] = 0
        first, last = 0, len(windows) - 1
        while first < last:
            level, pieces = windows[last]
            spare, giver = windows[first]
            moved = cut(giver, min(self.window - level, spare))
            pieces.extend(moved)
            level += min(self.window - level, spare)
            windows[last], windows[first] = (level, pieces), (spare - sum(len(ids) for *_, ids in moved), giver)
            if not windows[first][0]:
                first += 1
            if level == self.window:
                self.done.append(pieces)
                last -= 1
        if first == last:
            self.put(windows[first][1], windows[first][0])

    def finish(self) -> None:
        """Settle, and cut the last window into lengths that are powers of two."""
        self.settle()
        for level, own in enumerate(self.open):
            for pieces in own:
                for bit in range(level.bit_length()):
                    if level >> bit & 1:
                        self.done.append(cut(pieces, 1 << bit))
            own.clear()
        self.counts[:] = 0


def cut(pieces: list[Piece], size: int) -> list[Piece]:
    """Take the last `size` ids out of a window."""
    taken = []
    while size:
        document, start, ids = pieces.pop()
        keep = max(len(ids) - size, 0)
        if keep:
            pieces.append((document, start, ids[:keep]))
        taken.append((document, start + keep, ids[keep:]))
        size -= len(ids) - keep
    return taken[::-1]


def pack(documents: DataFrame, vocabulary: str, window: int = WINDOW, key: str = "doc_id") -> DataFrame:
    """The pieces of all documents (key, text) in sequences of at most `window` ids: key, and
    start, length, ids_crc32, doc_tokens, sequence_id and offset of the piece.

    A document's ids are its text's under the tokenizer file `vocabulary`, then one id that
    ends it, so a NULL or empty text has one. Each id lies in one piece. A longer text fills
    as many sequences as it needs; equal rows are packed one by one; keys may be NULL or
    repeat; no documents give no rows; other columns are ignored. Every task packs its own
    rows and numbers its sequences under its partition, so `documents` must be a stored table
    or a query that gives the same partitions again.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(vocabulary), Packer(window)
        sequence = TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        sizes: list[int] = []
        read = 0

        def told() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for number, pieces in enumerate(packer.done, sequence):
                offset = 0
                for document, start, ids in pieces:
                    rows.append((document, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), sizes[document], number, offset))
                    offset += len(ids)
            sequence += len(packer.done)
            packer.done.clear()
            table = np.array(rows, np.int64).reshape(-1, 7).T
            own = pa.chunked_array(keys).take(pa.array(table[0])).combine_chunks()
            return pa.record_batch([own, *map(pa.array, table[1:])], [key, *COLUMNS])

        for batch in slices(batches):
            for ids in encoder.encode(batch.column("text")):
                packer.add(len(sizes), ids)
                sizes.append(len(ids))
                read += len(ids)
            keys.append(batch.column(key))
            if read >= BLOCK_TOKENS:
                packer.settle()
                yield told()
                # What is left of the block is one window: keep its documents only.
                left = [piece for own in packer.open for pieces in own for piece in pieces]
                kept = sorted({document for document, *_ in left})
                keys = [pa.chunked_array(keys).take(pa.array(kept, pa.int64())).combine_chunks()]
                sizes = [sizes[document] for document in kept]
                place = {document: k for k, document in enumerate(kept)}
                packer = Packer(window)
                if left:
                    packer.put([(place[document], start, ids.copy()) for document, start, ids in left], sum(len(ids) for *_, ids in left))
                read = 0
        packer.finish()
        if packer.done:
            yield told()

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(work, f"{key} {kind}, " + ", ".join(f"{name} long" for name in COLUMNS))


def default_vocabulary() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every document's ids in sequences of at most 4096."""
    return pack(read_table(spark, base, "documents"), vocabulary or default_vocabulary())
