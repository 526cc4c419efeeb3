"""Near duplicates by BagMinHash: weighted Jaccard similarity of the multisets of five-word shingles.

Each shingle owns Poisson processes over the discretised weights [0, 1), [1, 3),
[3, 7) and so on: points with a time, a weight and a slot of the signature. A text
meets the points below the number of times that it has the shingle, and each slot
keeps its earliest. Two texts agree in a slot with a probability equal to their
weighted Jaccard similarity. Points are drawn only up to the time by which a
text's slots are full, so long texts cost little more than their shingles.

Bands of four slots bring similar texts together. A bucket's texts are compared with
a few heads, which share many buckets with others and so are likely to be what the others
were copied from. Links to heads join large groups at little cost.
Buckets that still hold several classes are finished by their texts' rarest shingles:
two texts above the threshold must share one of them, so texts that have only a common
template in common are never paired. Signatures rule out what is far apart; the rest is
decided by the exact overlap of the multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.stored import stored
from regstream.llm.textbatch import Texts, hash_pieces, mix, powers, slices, windows
from regstream.sources.tables import read_table

SHINGLE = 5
SLOTS, ROWS = 96, 4  # 24 bands; at a similarity of 0.8 all of them miss in 3 of a million pairs
LEAST = 0.6  # agreement of signatures from which texts are compared; at a similarity of 0.8 about 3 in a million pairs agree less
HEADS = 2  # of a bucket, at most
FREQUENT = 8  # texts that have a shingle; below, shingles count as equally rare
BROADCAST_ROWS = 1_000_000  # of two numbers each
_UNIT = 2.0**-53


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles and their texts; a text of fewer words is one shingle, one without words has none."""
    starts, lengths = texts.words()
    hashes, owner = hash_pieces(texts.bytes, starts, lengths), texts.of(starts)
    full, first = windows(hashes, owner, SHINGLE)
    size = np.bincount(owner, minlength=texts.count)
    few = size[owner] < SHINGLE
    within = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
    short = np.zeros(texts.count, np.uint64)
    np.add.at(short, owner[few], hashes[few] * powers(SHINGLE + 1)[within[few] + 1])
    lone = np.flatnonzero((size > 0) & (size < SHINGLE))
    return np.concatenate([full, mix(short[lone])]), np.concatenate([owner[first], lone])


def _unit(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


def signatures(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """`SLOTS` numbers for each of `count` texts: the times of the earliest points; infinite for a text without shingles."""
    at, _ = pd.factorize(mix(hashes + mix(owner.astype(np.uint64))))
    weights = np.bincount(at)
    first = np.empty(len(weights), np.int64)
    first[at[::-1]] = np.arange(len(at))[::-1]
    hashes, owner, weights = hashes[first], owner[first], weights.astype(np.float64)
    out = np.full(count * SLOTS, np.inf)
    total = np.bincount(owner, weights, count)
    until = SLOTS * (np.log(SLOTS) + 3) / np.maximum(total, 1)
    open_ = total > 0
    while open_.any():
        own = open_[owner]
        keys, texts, most, low, level = hashes[own], owner[own], weights[own], 0.0, 0
        while len(keys):
            width = 2.0**level
            time, step = np.zeros(len(keys)), 0
            state, who, limit = mix(keys + np.uint64(level + 1)), texts, most
            while len(state):
                state = mix(state + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_unit(state)) / width
                on = time <= until[who]
                state, time, who, limit = state[on], time[on], who[on], limit[on]
                mark = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
                met = (low + width * _unit(mark) < limit) if level else slice(None)
                slot = (mark[met] & np.uint64(0xFFFF)).astype(np.int64) % SLOTS
                np.minimum.at(out, who[met] * SLOTS + slot, time[met])
                step += 1
            low, level = low + width, level + 1
            more = most > low
            keys, texts, most = keys[more], texts[more], most[more]
        open_ &= np.isinf(out.reshape(count, SLOTS)).any(axis=1)
        until *= 3
    return out.reshape(count, SLOTS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = SLOTS // ROWS
    for batch in slices(batches):
        values = signatures(*shingles(Texts(batch.column("text"))), batch.num_rows)
        some = np.isfinite(values[:, 0])
        bits = mix(values[some].view(np.uint64))
        buckets = mix((bits.reshape(-1, bands, ROWS) * powers(ROWS + 1)[1:]).sum(axis=2) + np.arange(1, bands + 1, dtype=np.uint64))
        lists = pa.ListArray.from_arrays(np.arange(len(buckets) + 1, dtype=np.int32) * bands, buckets.ravel().view(np.int64))
        short = pa.array([row.tobytes() for row in bits.astype(np.uint8)], pa.binary())
        yield pa.record_batch([batch.column("text_id").filter(pa.array(some)), short, lists], ["text_id", "sketch", "buckets"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SLOTS) for c in ("sketch", "head_sketch"))
        yield batch.select(["text_id", "head"]).filter(pa.array((a == b).mean(axis=1) >= LEAST))


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts, by all their shingles."""
    (a, of_a), (b, of_b) = shingles(Texts(left)), shingles(Texts(right))
    owner = np.concatenate([of_a, of_b])
    at, _ = pd.factorize(mix(np.concatenate([a, b]) + mix(owner.astype(np.uint64))))
    size = int(at.max(initial=-1)) + 1
    n, m = np.bincount(at[: len(a)], minlength=size), np.bincount(at[len(a) :], minlength=size)
    pair = np.zeros(size, np.int64)
    pair[at] = owner
    common, all_ = np.bincount(pair, np.minimum(n, m), len(left)), np.bincount(pair, np.maximum(n, m), len(left))
    return common / np.maximum(all_, 1)


def _similar(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The (text_id, head) pairs whose texts are at least `threshold` similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches), "head_text"):
            near = pa.array(overlaps(batch.column("text"), batch.column("head_text")) >= threshold)
            yield batch.select(["text_id", "head"]).filter(near)

    own, heads = sketches.select("text_id", "sketch"), sketches.select(F.col("text_id").alias("head"), F.col("sketch").alias("head_sketch"))
    maybe = stored(pairs.join(own, "text_id").join(heads, "head").select("text_id", "head", "sketch", "head_sketch").mapInArrow(_alike, "text_id long, head long"))
    heads = maybe.select(F.col("head").alias("text_id")).distinct()
    head_texts = texts.join(heads, "text_id", "left_semi").select(F.col("text_id").alias("head"), F.col("text").alias("head_text"))
    both = maybe.join(texts, "text_id").join(head_texts.repartition("head"), "head").select("text_id", "head", "text", "head_text")
    return both.mapInArrow(compare, "text_id long, head long")


def _beside_heads(members: DataFrame) -> DataFrame:
    """Each text beside the heads of its buckets: text_id, head. A head is the first of a share of a bucket's texts in the order of `rank`."""
    rows = members.select("text_id", "rank", F.explode("buckets").alias("bucket"))
    firsts = [F.min(F.when(F.pmod("text_id", F.lit(HEADS)) == k, F.struct("rank", "text_id"))) for k in range(HEADS)]
    heads = rows.groupBy("bucket").agg(F.array(*firsts).alias("heads"))
    return rows.join(heads, "bucket").select("text_id", F.explode("heads.text_id").alias("head")).where("text_id != head").distinct()


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text; a further copy of one counts as another shingle."""
    for batch in slices(batches):
        hashes, owner = shingles(Texts(batch.column("text")))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
        copy = np.arange(len(hashes)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        rows = pa.array(owner)
        size = np.bincount(owner, minlength=batch.num_rows)[owner]
        shingle = mix(hashes + mix(copy.astype(np.uint64))).view(np.int64)
        yield pa.record_batch([batch.column("text_id").take(rows), batch.column("class").take(rows), pa.array(size), pa.array(shingle)], ["text_id", "class", "size", "shingle"])


def sharing_rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs among `texts` (text_id, class, text) of different classes that can be similar enough: text_id, head.

    In an order of shingles common to all texts, rare ones first, two texts above the threshold
    share one within the first shingles of each: so many that those after them are too few.
    """
    shingle_rows = texts.select("text_id", "class", "text").mapInArrow(_elements, "text_id long, class long, size long, shingle long")
    frequent = stored(shingle_rows.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") >= FREQUENT))
    few = frequent.count() <= BROADCAST_ROWS
    known = shingle_rows.join(F.broadcast(frequent) if few else frequent, "shingle", "left")
    first = F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle"))), 1, _first(threshold))
    rows = stored(known.groupBy("text_id", "class", "size").agg(first.alias("first")).select("text_id", "class", "size", F.posexplode("first.shingle").alias("place", "shingle")))
    both = 2 * threshold / (1 + threshold)  # of the texts' mean size must be common
    a, b = rows.where(F.col("place") < _first(both)).alias("a"), rows.alias("b")
    ordered = F.struct("a.size", "a.text_id") < F.struct("b.size", "b.text_id")
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = left >= both / 2 * (F.col("a.size") + F.col("b.size")) - 1e-6
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") != F.col("b.class")) & ordered & enough)
    return met.select(F.col("a.text_id").alias("text_id"), F.col("b.text_id").alias("head")).distinct()


def _first(share: float) -> Column:
    """How many of a text's first shingles must hold a common one if `share` of all are common."""
    return (F.col("size") - F.ceil(F.col("size") * share - 1e-6) + 1).cast("int")


def _classes(documents: DataFrame, threshold: float) -> DataFrame:
    """The class of each text among `documents` (text_id, text) that has similar ones: text_id, class."""
    sketches = stored(documents.mapInArrow(_sketches, "text_id long, sketch binary, buckets array<long>").distinct())
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a set number: joins by text_id then leave the texts in place
    rows = sketches.select("text_id", F.explode("buckets").alias("bucket"))
    shared = rows.join(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")
    members = shared.groupBy("text_id").agg((-F.sum("n")).alias("rank"), F.collect_list("bucket").alias("buckets"))
    members = stored(members.join(sketches.select("text_id", "sketch"), "text_id"))
    texts = stored(documents.join(members.select("text_id"), "text_id").groupBy("text_id").agg(F.min("text").alias("text")).repartition(parts, "text_id"))
    links = stored(_similar(_beside_heads(members), members, texts, threshold))
    classes = stored(members.join(components(links), "text_id", "left").select("text_id", F.coalesce("class", "text_id").alias("class"), "buckets"))
    rows = classes.select("text_id", "class", F.explode("buckets").alias("bucket"))
    open_ = rows.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most")
    left = stored(rows.join(open_, "bucket", "left_semi").select("text_id", "class").distinct())
    pairs = sharing_rare_shingles(texts.join(left, "text_id"), threshold)
    return _joined(classes.select("text_id", "class"), _similar(pairs, members, texts, threshold))


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """`classes` (text_id, class) after `links` between texts of different ones."""
    ends = classes.select(F.col("text_id").alias("head"), F.col("class").alias("head_class"))
    between = links.join(classes, "text_id").join(ends, "head").select(F.col("class").alias("text_id"), F.col("head_class").alias("head"))
    wider = components(between).select(F.col("text_id").alias("class"), F.col("class").alias("wider"))
    return classes.join(wider, "class", "left").select("text_id", F.coalesce("wider", "class").alias("class"))


def components(links: DataFrame) -> DataFrame:
    """The least text of each linked text's class: text_id, class. Every round takes the least neighbour and skips ahead."""
    edges = stored(links.union(links.select("head", "text_id")).distinct().toDF("text_id", "other"))
    classes = stored(edges.groupBy("text_id").agg(F.least(F.min("other"), F.col("text_id")).alias("class")))
    while True:
        near = edges.join(classes.withColumnRenamed("text_id", "other"), "other").groupBy("text_id").agg(F.min("class").alias("near"))
        closer = classes.join(near, "text_id").select("text_id", F.col("class").alias("was"), F.least("class", "near").alias("step"))
        ahead = classes.select(F.col("text_id").alias("step"), F.col("class").alias("class"))
        fresh = stored(closer.join(ahead, "step").select("text_id", "was", F.least("step", "class").alias("class")))
        if fresh.where("`class` != was").isEmpty():
            return fresh.select("text_id", "class")
        classes = fresh.select("text_id", "class")


def text_id() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def near_duplicates(documents: DataFrame, threshold: float = 0.8, key: str = "doc_id") -> DataFrame:
    """One row for each row of `documents` (key, text): key, class_id, class_size, kept
    and text_id.

    A class holds equal texts and all that links of at least `threshold` reach;
    class_id is its least key, of which one row is kept. Texts under five words
    are near only if their words are equal; NULL and empty texts are equal; a NULL
    key is greater than all others; no documents give no rows. Texts are told apart
    by a 64-bit hash. Similar texts share ten buckets on average; a link is missed
    only if they share none or their signatures agree too little.
    """
    texts = documents.select(text_id().alias("text_id"), key, "text")
    classes = _classes(texts.select("text_id", "text"), threshold)
    rows = stored(texts.select(key, "text_id", F.monotonically_increasing_id().alias("row")).join(classes, "text_id", "left")
                  .select(key, "row", "text_id", F.coalesce("class", "text_id").alias("class")))
    least = F.min(F.struct(F.col(key).isNull().alias("none"), key, "row"))
    heads = rows.groupBy("class").agg(least.alias("head"), F.count("*").alias("class_size"))
    return rows.join(heads, "class").select(key, F.col(f"head.{key}").alias("class_id"), "class_size", (F.col("row") == F.col("head.row")).alias("kept"), "text_id")


def unlike_documents(documents: DataFrame, threshold: float = 0.8, key: str = "doc_id") -> DataFrame:
    """The one document of each class that is kept, with all its columns."""
    kept = near_duplicates(documents, threshold, key).where("kept").select(F.col(key).alias("_key"), F.col("text_id").alias("_text"))
    rows = documents.withColumn("_text", text_id())
    same = (rows["_text"] == kept["_text"]) & rows[key].eqNullSafe(kept["_key"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["_text"]).select(*documents.columns)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(read_table(spark, base, "documents"))
