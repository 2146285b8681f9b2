"""Tests that token files round-trip the tokenizer's exact output for each full text."""

import os
import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id
from tokenizers import Tokenizer

from shelfwise.llm.queries import TOKENIZER_FILE, export_tokens
from shelfwise.llm.token_files import OrcLayout, read_token_files, write_token_files
from shelfwise.llm.tokenizing import Encoder
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    with_conflicting_columns,
)
from tests.running import get_final_plan

WHITESPACE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "\t",
    "\x1f",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
]
NON_WHITESPACE_FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    "ll",
    "é",
    "7",
    ".",
    "!!",
    "\x7f",
    "—",
    "中",
    "<|endoftext|>",
]


def get_tokenizer_path(name=TOKENIZER_FILE):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, special_as_text",
    [(TOKENIZER_FILE, False), (TOKENIZER_FILE, True), ("word_bpe_49k.json", False)],
)
def test_chunked_encoding_matches_full_text_encoding(name, special_as_text):
    encoder = Encoder(get_tokenizer_path(name).read_text(), special_as_text)
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    reference_tokenizer.encode_special_tokens = special_as_text
    edge_case_strategy = st.lists(
        st.sampled_from(WHITESPACE_FRAGMENTS + NON_WHITESPACE_FRAGMENTS), max_size=25
    ).map("".join)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(edge_case_strategy | st.text(), max_size=6))
    def assert_matches_reference(texts):
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert (
            encoder.encode(pa.array(texts, pa.large_string()), 2).to_pylist()
            == expected
        )

    assert_matches_reference()


def test_edge_case_rows_round_trip_in_order_with_checksums(table):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 200_000),
        *(generate_prose(rng, 30) for _ in range(60)),
    ]
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True))
    rows += rows[-2:]
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    offset = 0
    expected = []
    for doc_id, text in [(None, "no id"), *sorted(rows)]:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    docs_df = with_conflicting_columns(
        table([*rows, (None, "no id")], TEXTS_SCHEMA), "ids", "part", "tie"
    )
    assert_rows_equal(export_tokens(docs_df), expected)


def test_stripes_are_read_in_parallel_and_lookups_skip_most_rows(
    spark, tmp_path, configure
):
    docs_df = spark.range(0, 16_000, 2).select(
        col("id").alias("doc_id"), md5(F.bin("id"))
    )
    layout = OrcLayout(n_files=1, stripe_bytes=2**14, rows_per_index_entry=1000)
    write_token_files(
        docs_df.toDF("doc_id", "text"), str(tmp_path), get_tokenizer_path(), 2, layout
    )
    (orc_file,) = map(orc.ORCFile, tmp_path.glob("ids/*.orc"))
    assert orc_file.nstripes > 2 and orc_file.row_index_stride == 1000
    assert orc_file.read(["doc_id"])["doc_id"].to_pylist() == list(range(0, 16_000, 2))

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{tmp_path}/ids").filter(col("doc_id") == doc_id)
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(5000) <= 1024
    # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(5001) == 0
    tokens_df = read_token_files(spark, str(tmp_path))
    assert "EqualTo(doc_id,5000)" in get_final_plan(tokens_df.filter("doc_id = 5000"))
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    partition_counts = (
        tokens_df.groupBy(spark_partition_id()).agg(F.count("ids")).collect()
    )
    assert (
        len(partition_counts) > 2
        and sum(count for _, count in partition_counts) == 8000
    )


def test_empty_table_exports_no_rows(table):
    assert (
        export_tokens(
            table([], TEXTS_SCHEMA), tokenizer_dir=get_tokenizer_path().parent
        ).collect()
        == []
    )
