"""From raw documents to the token ids of a training mix, in five stages.

Each stage is written as Parquet under the shared checkpoint folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regstream.llm.byte_pairs import default_vocabulary, encode, read_ranks
from regstream.llm.exact_dedup import distinct_documents, later_half
from regstream.llm.mixing import mix_documents
from regstream.llm.near_duplicates import unlike_documents
from regstream.llm.toxicity import clean_documents
from regstream.sources.tables import read_table
from regstream.streaming.storage import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, takes for toxic go."""
    return clean_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts one document stays."""
    return distinct_documents(docs, later_half(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates one document stays."""
    return unlike_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once or twice, by its source's weight, in the order of training."""
    return mix_documents(docs, least=1.0)


def in_order(docs: DataFrame) -> DataFrame:
    """The rows of a stored table with `place`: their doc_id and their position (from 0) in the order of writing."""
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("int")  # file names in order of text go wrong beyond 99,999
    before = F.sum("n").over(Window.orderBy(number, "file")) - F.col("n")  # one row for each file
    starts = rows.groupBy("file").agg(F.count("*").alias("n")).select("file", before.alias("start"))
    place = F.struct("doc_id", (F.col("start") + F.col("row")).alias("position"))
    return rows.join(F.broadcast(starts), "file").select(place.alias("place"), "text")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document of the stored mix, and its position in training: doc_id, position, ids, n_tokens."""
    return encode(in_order(docs), read_ranks(default_vocabulary()), "place").select("place.*", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
