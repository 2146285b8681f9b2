"""Store token ids in ORC files, sorted by document and indexed for lookups.

``<location>/ids`` holds one row per document. ORC stores the ids as run-length encoded integers in
stripes that tasks read independently. Each row group has min/max statistics and a Bloom filter for
its document ids, so a filter on ``doc_id`` skips files, stripes and row groups.
``<location>/parts`` is written last and records each file's offset in the global token sequence.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, spark_partition_id, xxhash64

from shelfwise.llm.batches import iter_text_chunks
from shelfwise.llm.tokenizing import Encoder
from shelfwise.scaling import broadcast_if_small, get_target_parallelism

ENCODED_SCHEMA = "doc_id long, start_in_part long, n_tokens long, ids array<int>"
STORED_SCHEMA = f"{ENCODED_SCHEMA}, part int"
PARTS_SCHEMA = "part int, n_documents long, n_tokens long, part_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout settings. ``n_files`` defaults to the session's shuffle partition count."""

    n_files: int | None = None
    stripe_bytes: int = 32 * 2**20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            # This format version uses RLE v2 for integers.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1000,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str | Path,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
    special_as_text: bool = False,
) -> None:
    """Tokenize each text in full, append ``eos_id`` and write in ascending ``doc_id`` order.

    ``tokenizer_file`` is read on the driver and broadcast to the executors. Special tokens in a
    text are encoded as their ids unless ``special_as_text`` is set. ``location`` must be new.

    A null or empty text produces only ``eos_id``. Rows are not deduplicated; a hash of the text
    breaks ties, and null ids sort first. Empty input produces files with no rows.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, tokens_written = None, 0
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json.value, special_as_text)
            for rows, texts in iter_text_chunks(batch["text"]):
                ids = encoder.encode(texts, eos_id)
                offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
                columns = [batch["doc_id"][rows], offsets[:-1], np.diff(offsets), ids]
                yield pa.record_batch(
                    columns, ["doc_id", "start_in_part", "n_tokens", "ids"]
                )
                tokens_written = offsets[-1]

    (
        docs.select(col("doc_id").cast("long"), "text", xxhash64("text").alias("tie"))
        .repartitionByRange(
            layout.n_files or get_target_parallelism(spark), "doc_id", "tie"
        )
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(encode, ENCODED_SCHEMA)
        .withColumn("part", spark_partition_id())
        .write.options(**layout.options())
        .orc(f"{location}/ids")
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    (
        spark.read.schema(STORED_SCHEMA)
        .orc(f"{location}/ids")
        .groupBy("part")
        .agg(count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn("part_start", part_start)
        .write.orc(f"{location}/parts")
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    parts = (
        spark.read.schema(PARTS_SCHEMA)
        .orc(f"{location}/parts")
        .select("part", "part_start")
    )
    docs = (
        spark.read.schema(STORED_SCHEMA)
        .orc(f"{location}/ids")
        .join(broadcast_if_small(parts), "part")
    )
    start = col("part_start") + col("start_in_part")
    return docs.select("doc_id", start.alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column | str) -> Column:
    """Compute the CRC-32 of a list of ids encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(compute_checksums, "long")(ids)
