"""Batch and streaming readers for Parquet input tables."""

import re

from pyspark.sql import DataFrame, SparkSession

STREAM_OPTIONS = {
    # Caps the micro-batch size, which also limits how much data a hot key can send to one task.
    "maxBytesPerTrigger": str(2**30),
    # By default, Spark ignores files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


def is_parquet(location: str) -> bool:
    """Return whether the file or folder name ends in ``.parquet``."""
    return location.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(location)


def stream_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet folder or single file as a stream, with an explicit schema."""
    # The file stream source rejects a plain path to a single file, but accepts a glob matching it.
    parent, slash, name = location.rstrip("/").rpartition("/")
    escaped_name = re.sub(r"([\\*?\[\]{},])", r"\\\1", name)
    reader = spark.readStream.schema(schema).options(**STREAM_OPTIONS)
    return reader.parquet(f"{parent}{slash}{{{escaped_name}}}")
