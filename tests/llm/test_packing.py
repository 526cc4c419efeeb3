"""Packed sequences put together again, against the tokenizer's ids of whole texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from regstream.llm import packing


def ids_of(texts):
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    tokenizer.encode_special_tokens = True
    return [e.ids + [2] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def check(rows, texts, window):
    """`texts` by key. Every id lies in one piece, and sequences have no gaps."""
    ids = dict(zip(texts, ids_of([t or "" for t in texts.values()]), strict=True))
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        own = ids[row.doc_id]
        piece = np.array(own[row.start : row.start + row.length], "<u4")
        assert (row.length, row.doc_tokens, row.ids_crc32) == (len(piece), len(own), zlib.crc32(piece.tobytes()))
        by_document[row.doc_id].append((row.start, row.length))
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert by_document.keys() == texts.keys()
    for key, pieces in by_document.items():
        assert [a for a, _ in sorted(pieces)] == list(np.cumsum([0, *(n for _, n in sorted(pieces))])[:-1])
        assert sum(n for _, n in pieces) == len(ids[key])
    sizes = []
    for pieces in by_sequence.values():
        assert [a for a, _ in sorted(pieces)] == list(np.cumsum([0, *(n for _, n in sorted(pieces))])[:-1])
        sizes.append(sum(n for _, n in pieces))
    assert max(sizes) <= window
    return sizes


@pytest.mark.parametrize("window", [64, 4096])
def test_every_id_is_packed_once_without_padding(spark, monkeypatch, window):
    rng = random.Random(5)
    odd = [None, "", " \n", "It's <|endoftext|> n't 12 éÉ 日本 \x1f é x́ ́a Σας", "a" * 5000, "word " * 9000]
    texts = dict(enumerate(odd + [" ".join(rng.choice(["Tree", "it's", "1999", "naïve", "?!"]) for _ in range(rng.randint(0, 300))) for _ in range(200)]))
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 5000)  # settle often
    made = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, start int").repartition(3)
    sizes = check(packing.pack(made, packing.default_vocabulary(), window).collect(), texts, window)
    assert all(size == window or size & (size - 1) == 0 for size in sizes)
    assert packing.pack(made.where("false"), packing.default_vocabulary()).count() == 0


def test_level_has_the_least_sum_of_squares():
    rng = np.random.default_rng(2)
    packer = packing.Packer(16)
    for _ in range(3000):
        size = int(rng.integers(1, 16))
        packer.counts[1:16] = rng.integers(0, 4, 15) * rng.integers(0, 2, 15)
        costs = {}
        for level in range(16 - size + 1):
            if level == 0 or packer.counts[level]:
                after = packer.counts.copy()
                after[level] -= level > 0
                after[level + size] += 1
                costs[level] = int((after[1:16] ** 2).sum())
        chosen = packer.level(size)
        assert chosen == max(level for level, cost in costs.items() if cost == min(costs.values()))


def test_most_documents_stay_whole():
    packer, rng = packing.Packer(4096), np.random.default_rng(4)
    sizes = rng.integers(20, 1500, 5000)
    for k, size in enumerate(sizes):
        packer.add(k, np.zeros(size, np.uint32))
    packer.finish()
    pieces = sum(map(len, packer.done))
    assert pieces < 1.2 * len(sizes)
    assert sum(len(ids) for own in packer.done for *_, ids in own) == sizes.sum()
