"""regstream: registration and sales event analytics on Spark.

Batch and Structured Streaming jobs over message topics, landed user files and
stored count tables: parsing, deduplication, late-data handling, cumulative,
daily and trailing counts, enrichment, upserts with change rows, profiling,
exports and streaming progress tables.
"""
