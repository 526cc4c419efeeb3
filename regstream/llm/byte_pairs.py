"""Byte-level BPE encoding and decoding of a corpus, each distinct word encoded once.

Texts are split into pre-tokens. Blocks of texts keep their pre-tokens as codes
by position, and send their distinct words to a shuffle by word, where each word
of the corpus is encoded once. The ids go back to the blocks that asked for
them, and every text is put together again by position. Decoding looks the ids
up in the table of token bytes.

The input is read twice, once for the words and once for the positions, so it
must be a stored table or a deterministic query over one. Blocks are named by
their content; if a second read gave other rows, the job would stop with an error
rather than mix up words.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession

from regstream.llm.textbatch import Texts, hash_pieces, mix, slices
from regstream.sources.tables import read_table

BLOCK_BYTES = 8 << 20
OTHER, LETTER, NUMBER, SPACE, END = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    for first in range(0, len(out), 4096):
        characters = "".join(map(chr, range(first, first + 4096)))
        for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
            for found in regex.finditer(pattern, characters):
                out[first + found.start() : first + found.end()] = kind
    return out


def pre_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths in bytes of the pieces that are encoded apart.

    A piece is a run of letters, of digits or of other characters, with one space
    before it if there is one; an English contraction's ending; or white space,
    of which the last character before a word stands alone.
    """
    lead = np.flatnonzero((texts.bytes & 0xC0) != 0x80)
    chars = np.frombuffer(texts.bytes.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = _kinds()[chars]
    kind[np.searchsorted(lead, texts.ends)] = END
    before = np.append(np.uint8(END), kind[:-1])
    starts = (kind != before) | (kind == END)
    word = (kind != SPACE) & (kind != END)
    opening = np.flatnonzero(starts & word & (before == SPACE))
    starts[opening - 1] = True
    joined = opening[chars[opening - 1] == 32]
    starts[joined] = False
    quotes = np.flatnonzero((chars == 39) & starts)
    quotes = quotes[kind[np.minimum(quotes + 1, len(kind) - 1)] == LETTER]
    for ending in CONTRACTIONS:
        own = quotes[quotes + len(ending) < len(chars)]
        for k, letter in enumerate(ending):
            own = own[chars[own + 1 + k] == ord(letter)]
        starts[own + 1] = False
        after = own + 1 + len(ending)
        starts[after[kind[after] == LETTER]] = True
    at = np.flatnonzero(starts)
    lengths = np.diff(np.append(lead[at], len(texts.bytes)))
    inside = kind[at] != END
    return lead[at][inside], lengths[inside]


def _pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The pieces as a binary column."""
    ends = np.cumsum(lengths)
    within = np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - lengths, lengths)
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[within + np.repeat(starts, lengths)])])


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2^32, compressed by the bytes' places."""
    planes = np.ascontiguousarray(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


class _Block:
    """Texts read one after the other, with their distinct words and their positions."""

    def __init__(self) -> None:
        self.keys, self.hashes, self.sizes, self.words, self.seen, self.bytes = [], [], [], [], [], 0

    def add(self, key: pa.Array, column: pa.Array) -> None:
        texts = Texts(column)
        starts, lengths = pre_tokens(texts)
        hashes = hash_pieces(texts.bytes, starts, lengths)
        at, found = pd.factorize(hashes)
        first = np.empty(len(found), np.int64)
        first[at[::-1]] = np.arange(len(at))[::-1]
        self.keys.append(key)
        self.hashes.append(hashes)
        self.sizes.append(texts.tally(starts))
        self.seen.append(found)
        self.words.append(_pieces(texts.bytes, starts[first], lengths[first]))
        self.bytes += len(texts.bytes)

    def name(self) -> int:
        """A number that follows from all texts and their order."""
        told = np.concatenate([*self.hashes, *(x.astype(np.uint64) for x in self.sizes)])
        return int(mix(told ^ (np.arange(len(told), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))).sum(keepdims=True).view(np.int64)[0])

    def codes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word at every position by its rank in frequency, the words' hashes by rank, and where each first appears."""
        at, known = pd.factorize(np.concatenate(self.hashes))
        order = np.argsort(-np.bincount(at, minlength=len(known)), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        return rank[at], known[order], order

    def distinct(self, parts: int) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
        """For each part of the hashes, its words' codes and bytes."""
        _, hashes, order = self.codes()
        again, seen = pd.factorize(np.concatenate(self.seen))  # in order of appearance, as in `codes`
        first = np.empty(len(seen), np.int64)
        first[again[::-1]] = np.arange(len(again))[::-1]
        part = (hashes % np.uint64(parts)).astype(np.int64)
        by_part = np.argsort(part, kind="stable")
        words, bounds = pa.concat_arrays(self.words), np.searchsorted(part[by_part], np.arange(parts + 1))
        for k in np.flatnonzero(np.diff(bounds)):
            codes = by_part[bounds[k] : bounds[k + 1]]
            yield int(k), codes, words.take(pa.array(first[order[codes]]))


def _blocks(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[_Block]:
    block = _Block()
    for batch in slices(batches):
        if block.keys and block.bytes + batch.nbytes > BLOCK_BYTES:
            yield block
            block = _Block()
        block.add(batch.column(key), batch.column("text"))
    if block.keys:
        yield block


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """The token ids of each whole text: key, ids.

    A NULL or empty text has no ids; special tokens' strings are ordinary text;
    equal rows get equal rows; no documents give no rows. Other columns are ignored.
    """
    kind = documents.schema[key].dataType.simpleString()
    texts = documents.select(key, "text")

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, key):
            rows = []
            for part, codes, words in block.distinct(parts):
                offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1]
                letters = zstandard.ZstdCompressor(level=1).compress(words.buffers()[2].to_pybytes()[: offsets[-1]])
                rows.append((part, block.name(), pack(np.diff(codes, prepend=0)), pack(np.diff(offsets)), letters))
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], ["part", "block", "codes", "sizes", "letters"])

    def list_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, key):
            codes, sizes = block.codes()[0], np.concatenate(block.sizes)
            for own in np.array_split(np.arange(len(sizes)), -(-len(codes) // 500_000) or 1):
                if len(own):
                    before, after = sizes[: own[0]].sum(), sizes[: own[-1] + 1].sum()
                    keys = pa.concat_arrays(block.keys).slice(own[0], len(own))
                    row = [pa.array([block.name()]), pa.array([keys.to_pylist()], pa.list_(keys.type)), pa.array([pack(sizes[own])]), pa.array([pack(codes[before:after])])]
                    yield pa.record_batch(row, ["block", "keys", "sizes", "codes"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, list[int]] = {}  # the distinct words of this part
        for batch in batches:
            for row in batch.to_pylist():
                letters = zstandard.ZstdDecompressor().decompress(row["letters"])
                ends = np.cumsum(unpack(row["sizes"])).tolist()
                out = []
                for start, end in zip([0, *ends], ends):
                    word = letters[start:end]
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = whole.encode_ordinary(word.decode("utf-8"))
                    out.append(ids)
                counts, ids = np.fromiter(map(len, out), np.uint32, len(out)), np.fromiter(chain.from_iterable(out), np.uint32)
                yield pa.record_batch([pa.array([x]) for x in (row["block"], row["codes"], pack(counts), pack(ids))], ["block", "codes", "counts", "ids"])

    def reassemble(positions: pa.Table, words: pa.Table) -> pa.Table:
        found = [(np.cumsum(unpack(r["codes"])), unpack(r["counts"]), unpack(r["ids"])) for r in words.to_pylist()]
        code, sizes, flat = (np.concatenate([x[k] for x in found] or [np.zeros(0, np.uint32)]).astype(np.int64) for k in range(3))
        at, count = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
        if code.max(initial=-1) < len(code):
            at[code], count[code] = np.cumsum(sizes) - sizes, sizes
        keys, lists = [], []
        for row in positions.to_pylist():
            own, ends = unpack(row["codes"]), np.cumsum(unpack(row["sizes"]))
            if not np.all(count[own] if own.max(initial=0) < max(len(count), 1) else False):
                raise RuntimeError("the texts changed between two reads; store them as a table first")
            n = count[own]
            after = np.append(0, np.cumsum(n))
            ids = flat[np.repeat(at[own] - after[:-1], n) + np.arange(after[-1])].astype(np.int32)
            keys.append(pa.array(row["keys"], positions.schema.field("keys").type.value_type))
            lists.append(pa.ListArray.from_arrays(np.append(0, after[ends]).astype(np.int32), pa.array(ids)))
        return pa.table({key: pa.chunked_array(keys), "ids": pa.chunked_array(lists)})

    words = texts.mapInArrow(list_words, "part long, block long, codes binary, sizes binary, letters binary")
    found = words.repartition(parts, "part").mapInArrow(encode_words, "block long, codes binary, counts binary, ids binary")
    positions = texts.mapInArrow(list_positions, f"block long, keys array<{kind}>, sizes binary, codes binary")
    return positions.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(reassemble, f"{key} {kind}, ids array<int>")


def _ids(column: pa.Array) -> Iterator[list[int]]:
    """The ids of one row after the other; none for NULL."""
    flat = column.flatten().to_numpy()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy()).tolist()
    for start, end in zip([0, *ends], ends):
        yield flat[start:end].tolist()


def _decoded(batches: Iterator[pa.RecordBatch], tokens: dict[int, bytes], key: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            own = batch.slice(at, 500)
            data = [b"".join(map(tokens.__getitem__, ids)) for ids in _ids(own.column("ids"))]
            yield pa.record_batch([own.column(key), own.column("ids"), pa.array(data, pa.binary())], [key, "ids", "bytes"])


def decode(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """The bytes that each row's ids stand for, by the table of token bytes: key, ids, bytes. NULL ids give none."""
    tokens = {rank: token for token, rank in ranks.items()}
    schema = f"{key} {encoded.schema[key].dataType.simpleString()}, ids array<int>, bytes binary"
    return encoded.select(key, "ids").mapInArrow(lambda batches: _decoded(batches, tokens, key), schema)


def token_digests(documents: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """Encode and decode every text; count and digest the ids and digest the decoded bytes."""
    ranks = read_ranks(vocabulary)
    tokens = {rank: token for token, rank in ranks.items()}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {rank: str(rank) for rank in tokens}
        for batch in _decoded(batches, tokens, key):
            ids = [hashlib.sha256(" ".join(map(names.__getitem__, x)).encode()).hexdigest() for x in _ids(batch.column("ids"))]
            data = [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("bytes")]
            yield pa.record_batch([batch.column(key), pc.list_value_length(batch.column("ids")).cast(pa.int64()), pa.array(ids, pa.string()), pa.array(data, pa.string())], [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema[key].dataType.simpleString()
    return encode(documents, ranks, key).mapInArrow(digest, f"{key} {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the vocabulary file."""
    return token_digests(read_table(spark, base, "documents"), vocabulary or default_vocabulary())
