"""Exact deduplication against snapshots by static binary-fuse filters.

A snapshot never changes, so its digests fit a filter of about nine bits each,
built once. Digests of a new batch that the filter rejects are new for sure.
The others join the snapshot's exact buckets, where the bytes of the texts are
compared. Duplicates within the new batch are grouped by themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.stored import stored
from regstream.llm.textbatch import mix
from regstream.sources.tables import read_table

BUCKET = 100_000  # digests in one filter, about
LARGE_GROUPS = 10_000  # groups above this share of all rows are broadcast to them: at most twice as many


class FuseFilter:
    """One byte for each of a few overlapping segments' slots; a key's three bytes combine to its fingerprint."""

    def __init__(self, seed: int, segment: int, segments: int, table: np.ndarray):
        self.seed, self.segment, self.segments, self.table = seed, segment, segments, table

    def slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three slots of each key, in segments next to each other, and its fingerprint."""
        h = mix(keys ^ mix(np.full(1, self.seed + 1, np.uint64)))
        first = ((h >> np.uint64(32)) * np.uint64(self.segments * self.segment) >> np.uint64(32)).astype(np.int64)
        base = first // self.segment * self.segment
        within = mix(h)
        own = [first, *(base + k * self.segment + (within >> np.uint64(20 * k)).astype(np.int64) % self.segment for k in (1, 2))]
        return np.stack(own), (h ^ (h >> np.uint64(32))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Filter of distinct keys: take off the keys that are alone in a slot until none is left, then fill backwards."""
        segment = 1 << max(2, int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25))
        segments = max(1, -(-int(len(keys) * 1.3 + 32) // segment) - 2)
        for seed in range(1000):
            own = cls(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
            slots, prints = own.slots(keys)
            count = np.bincount(slots.ravel(), minlength=len(own.table))
            which = np.zeros(len(own.table), np.int64)
            np.bitwise_xor.at(which, slots, np.arange(len(keys)))
            taken, left = [], len(keys)
            alone = np.flatnonzero(count == 1)
            while len(alone):
                ids, at = np.unique(which[alone], return_index=True)
                taken.append((ids, alone[at]))
                left -= len(ids)
                touched = slots[:, ids]
                np.subtract.at(count, touched, 1)
                np.bitwise_xor.at(which, touched, ids)
                touched = np.unique(touched)
                alone = touched[count[touched] == 1]
            if not left:
                for ids, at in reversed(taken):
                    own.table[at] = 0
                    own.table[at] = prints[ids] ^ np.bitwise_xor.reduce(own.table[slots[:, ids]], axis=0)
                return own
        raise RuntimeError("the keys are not distinct")

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the filter, and for one in 256 others."""
        slots, prints = self.slots(keys)
        return np.bitwise_xor.reduce(self.table[slots], axis=0) == prints


FILTERS = "bucket long, seed int, segment int, segments int, fingerprints binary"


def build_filters(digests: DataFrame, buckets: int) -> DataFrame:
    """One filter for each bucket of the distinct 64-bit `digest` values of a snapshot."""

    def build(rows: pa.Table) -> pa.Table:
        own = FuseFilter.build(np.unique(rows.column("digest").to_numpy()).view(np.uint64))
        return pa.table({"bucket": rows.column("bucket")[:1], "seed": pa.array([own.seed], pa.int32()), "segment": pa.array([own.segment], pa.int32()),
                         "segments": pa.array([own.segments], pa.int32()), "fingerprints": pa.array([own.table.tobytes()])})

    return digests.select(bucket(buckets).alias("bucket"), "digest").groupBy("bucket").applyInArrow(build, FILTERS)


def bucket(buckets: int) -> Column:
    return F.pmod(F.col("digest"), F.lit(buckets))


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The rows of `incoming` (text_sha256, digest) that a snapshot may hold."""

    def test(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not found.num_rows:
            return rows.select(["text_sha256"]).slice(0, 0)
        f = found.to_pylist()[0]
        own = FuseFilter(f["seed"], f["segment"], f["segments"], np.frombuffer(f["fingerprints"], np.uint8))
        return rows.select(["text_sha256"]).filter(pa.array(own.contains(rows.column("digest").to_numpy().view(np.uint64))))

    rows = incoming.select(bucket(buckets).alias("bucket"), "text_sha256", "digest")
    return rows.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(test, "text_sha256 string")


def deduplicate(documents: DataFrame, arrived: Column, key: str = "doc_id") -> DataFrame:
    """One row for each row of `documents` (key, text): key, keep_id, group_size, kept, text_sha256.

    `arrived` is true for the rows of the new batch; the others are the snapshot.
    Texts are equal when all their bytes are, NULL counting as empty. Of equal
    texts, over both sides, the row with the greatest key stays (any one of them
    if such rows repeat; a NULL key is least). No documents give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sha = F.sha2(text.cast("binary"), 256)
    texts = documents.select(key, text.alias("text"), sha.alias("text_sha256"), F.coalesce(arrived, F.lit(True)).alias("new"))
    rows = stored(texts.select(key, "text_sha256", "new", F.xxhash64("text_sha256").alias("digest"), F.monotonically_increasing_id().alias("row")))
    groups = stored(rows.groupBy("text_sha256", "digest", "new").agg(F.max(F.struct(key, "row")).alias("last"), F.count("*").alias("n")))
    snapshot, incoming = groups.where(~F.col("new")), groups.where("new")
    size = {side["new"]: side["n"] for side in groups.groupBy("new").agg(F.sum("n").alias("n")).collect()}
    buckets = 1 + size.get(False, 0) // BUCKET
    maybe = screen(incoming, build_filters(snapshot, buckets), buckets)
    held = snapshot.select("text_sha256", F.col("last").alias("held_last"), F.col("n").alias("held_n"))
    known = stored(incoming.join(maybe, "text_sha256").join(held, "text_sha256"))

    # The digests agree: compare the bytes. One text a side is enough, as equal ones are grouped first.
    both = texts.join(known.select("text_sha256"), "text_sha256", "left_semi").groupBy("text_sha256").agg(F.min("text").alias("text"), F.max("text").alias("other"))
    same = known.join(both.where("text = other"), "text_sha256", "left_semi")
    joined = same.select("text_sha256", F.greatest("last", "held_last").alias("all_last"), (F.col("n") + F.col("held_n")).alias("all_n"))

    # Groups that the snapshot does not share stand alone.
    final = stored(groups.join(joined, "text_sha256", "left").select("text_sha256", "new", F.coalesce("all_last", "last").alias("last"), F.coalesce("all_n", "n").alias("group_size")))
    large = F.col("group_size") > sum(size.values()) / LARGE_GROUPS
    by, hot = ["text_sha256", "new"], F.broadcast(final.where(large))
    found = rows.join(hot, by).unionByName(rows.join(hot, by, "left_anti").join(final.where(~large), by))
    return found.select(key, F.col(f"last.{key}").alias("keep_id"), "group_size", (F.col("last.row") == F.col("row")).alias("kept"), "text_sha256")


def distinct_documents(documents: DataFrame, arrived: Column, key: str = "doc_id") -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = deduplicate(documents, arrived, key).where("kept").select(F.col(key).alias("_key"), F.col("text_sha256").alias("_sha"))
    rows = documents.withColumn("_sha", F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    same = (rows["_sha"] == kept["_sha"]) & rows[key].eqNullSafe(kept["_key"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["_sha"]).select(*documents.columns)


def later_half(documents: DataFrame, key: str = "doc_id") -> Column:
    """True for the greater half of the keys, which grow as documents arrive."""
    middle = documents.agg(F.percentile_approx(key, 0.5)).first()[0]
    return F.col(key) > F.lit(middle)


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Duplicates among all documents: the later half as a new batch against a snapshot of the earlier half."""
    documents = read_table(spark, base, "documents")
    return deduplicate(documents, later_half(documents))
