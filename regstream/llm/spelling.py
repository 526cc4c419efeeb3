"""Spelling variants: words one edit apart, found by comparing blocks of padded code-point matrices.

Two words differ by one inserted, deleted or replaced code point exactly if their
common prefix and common suffix together reach the length of the longer one minus
one. A word is cut into three parts. One edit touches only one of them, so near words
share the other two: words are grouped by what is left without a part, and the matrices
of a group's words are compared block by block. Large groups are cut into blocks whose
pairs go to different tasks. A pair is taken where the part holds its first difference,
so it counts once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.stored import stored
from regstream.sources.tables import read_table

PARTS = 3
TILE = 128  # words of a block of the matrices
TILE_CELLS = 1 << 22  # code points of a block at most, unless one word is longer
GROUP = 4096  # words of a group that are compared in one task
BUNDLE = 1 << 15  # rows that a task compares at a time, about
RUNS = r"[A-Za-zÀ-ÿ]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(text.rlike(r"[À-ÿ]"), F.translate(text, letters, letters.lower())).otherwise(F.lower(text))


def count_words(documents: DataFrame, least_length: int = 6, least_count: int = 5, lose_every: int = 199, key: str = "doc_id") -> DataFrame:
    """The words of all texts that are long and frequent enough: word, n.

    Words are runs of Latin letters in lower case. To bring in known misspellings, a run loses
    one code point where `lose_every` divides the CRC-32 of the key and the run.
    """
    runs = documents.select(key, F.explode(F.regexp_extract_all("text", F.lit(RUNS), F.lit(0))).alias("run"))
    runs = runs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("id"), ascii_lower(F.col("run")).alias("run"))
    told = runs.select("run", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")).alias("h"))
    lost = (F.col("h") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.length("run")))
    words = told.select(F.when(F.col("h") % lose_every == 0, shorter).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _rows_by_part(words: DataFrame) -> DataFrame:
    """Each word without each of its parts: word, n, short (length of the shorter words of the group), part, group.

    It meets words of its own length, and those one longer or shorter. The parts are
    those of the shorter word; in the longer one the part has one code point more.
    """
    length, least = F.length("word"), words.agg(F.min(F.length("word"))).first()[0] or 0
    sizes = F.explode(F.filter(F.array(length, length - 1), lambda x: x >= least)).alias("short")
    rows = words.select("word", "n", sizes).select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
    start, end = (F.floor(F.col("short") * (F.col("part") + k) / PARTS).cast("int") for k in (0, 1))
    extra = length - F.col("short")
    rest = [F.substring("word", F.lit(1), start), F.substring("word", end + extra + 1, length)]
    return rows.withColumn("group", F.xxhash64("short", "part", *rest))


def _spread_groups(rows: DataFrame, limit: int) -> DataFrame:
    """Cut groups of over `limit` words into blocks, and give each pair of blocks a group of its own.

    `block` is a word's own block where only words of different blocks are compared, else -1.
    """
    large = rows.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > limit)
    blocks = F.ceil(F.col("size") / (limit // 2)).cast("int")
    rows = rows.join(large.select("group", blocks.alias("blocks")), "group", "left")
    own = F.when(F.col("blocks").isNotNull(), F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    other = F.explode(F.when(own.isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("own", own).withColumn("other", other)
    pair = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    apart = F.col("own") != F.col("other")
    return rows.select("word", "n", "short", "part", F.when(F.col("own").isNull(), F.col("group")).otherwise(pair).alias("group"),
                       F.when(apart, F.col("own")).otherwise(-1).alias("block"))


def aligned(words: list[bytes], width: int, right: bool) -> np.ndarray:
    """The words' code points as the columns of a matrix, padded by zeros to `width` at the other end."""
    padded = (word.rjust(width, b"\0") if right else word.ljust(width, b"\0") for word in words)
    return np.ascontiguousarray(np.frombuffer(b"".join(padded), np.uint8).reshape(-1, width).T)


def common(a: np.ndarray, b: np.ndarray, order: range) -> np.ndarray:
    """Length of the common run of every pair of words, by the matrices' rows in `order`; padding counts as equal."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    length = np.zeros(same.shape, np.int32)
    for k in order:
        same &= a[k][:, None] == b[k]
        if not same.any():
            break
        length += same
    return length


def near_pairs(words: list[bytes], short: np.ndarray, part: np.ndarray, group: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of each near pair. The rows are ordered by `short` and `group`."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    change = np.flatnonzero(np.diff(group) | np.diff(short)) + 1
    ends = np.append(change, len(words))
    end = ends[np.searchsorted(ends, np.arange(len(words)), side="right")]  # of each row's group
    lefts, rights, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(words):
        width = int(short[at]) + 1
        size = min(max(TILE_CELLS // width, 1), TILE)
        to = min(at + size, int(np.searchsorted(short, short[at], side="right")))
        head, tail = (aligned(words[at:to], width, right) for right in (False, True))
        for start in range(at, int(end[to - 1]), size):
            stop = min(start + size, int(end[to - 1]))
            head_b, tail_b = (aligned(words[start:stop], width, right) for right in (False, True))
            a, b = np.arange(at, to)[:, None], np.arange(start, stop)
            longer = np.maximum(lengths[a], lengths[b])
            prefix = np.minimum(common(head, head_b, range(width)), np.minimum(lengths[a], lengths[b]))
            suffix = common(tail, tail_b, range(width - 1, -1, -1))
            near = (prefix + suffix >= longer - 1) & (a < b) & (end[a] == end[b])
            near &= np.minimum(lengths[a], lengths[b]) == short[a]  # two longer words meet in a group of their own
            near &= _part_of(prefix, short[a]) == part[a]
            near &= (block[a] < 0) | (block[a] != block[b])
            i, j = np.nonzero(near)
            lefts.append(i + at)
            rights.append(j + start)
        at = to
    return np.concatenate(lefts), np.concatenate(rights)


def _part_of(position: np.ndarray, short: np.ndarray) -> np.ndarray:
    """The part of a word of length `short` that a position lies in."""
    return sum((position >= short * k // PARTS).astype(np.int64) for k in range(1, PARTS))


def _compare(table: pa.Table) -> pa.Table:
    table = table.sort_by([("short", "ascending"), ("group", "ascending")])
    texts = table.column("word").combine_chunks()
    columns = (table.column(c).to_numpy() for c in ("short", "part", "group", "block"))
    a, b = near_pairs([word.encode("latin-1") for word in texts.to_pylist()], *columns)
    word, other = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
    return pa.table({"word": texts.take(word), "near": texts.take(other), "near_n": table.column("n").take(other)})


def near_words(words: DataFrame, group: int = GROUP) -> DataFrame:
    """Each of the distinct `words` (word, n; code points up to U+00FF) beside each one that a single edit makes of it: word, near, near_n."""
    rows = stored(_spread_groups(_rows_by_part(words), group))
    bundles = rows.count() // BUNDLE + 1
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles)).alias("bundle")
    return rows.groupBy(bundle).applyInArrow(_compare, "word string, near string, near_n long")


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """The likely spelling of each of the distinct `words` (word, n): word, form, root, n, n_near, form_n.

    A word's form is the most frequent word near it (of equal ones the first in order), if that
    is at least `times` (over 1) as frequent; root is where the forms lead. Both may be reached by a word
    that is right: rare words next to frequent ones are not told from errors. No words give no rows.
    """
    words = stored(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    told = stored(words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                          F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")))
    roots = told.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = told.agg(F.max("n")).first()[0] or 1
    steps = 1
    while times**steps <= most:  # the longest chain of forms; every join doubles the steps taken
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots, steps = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))), 2 * steps
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, base: str) -> DataFrame:
    """The likely spelling of every frequent word of the documents."""
    return spelling_groups(count_words(read_table(spark, base, "documents")))
