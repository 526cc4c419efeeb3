"""Intermediate results that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regstream.streaming.storage import shared_folder


def stored(df: DataFrame) -> DataFrame:
    """`df`, computed once and read from the shared checkpoint folder from now on."""
    shared_folder(df.sparkSession)  # sets a folder in local mode
    return df.checkpoint()
