"""Predefined queries over a directory of corpus tables stored as ``<table>.parquet``.

Every query is a function of ``(spark, data_dir)``. Output files are written to a new location under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have an equivalent DuckDB query in an
adjacent constant, and the tests compare the two.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, lower, lpad

from shelfwise.llm.boosting import BoostedTrees
from shelfwise.llm.decontamination import find_benchmark_matches
from shelfwise.llm.impact_search import (
    build_impact_index,
    quantize_embeddings,
    search_impact_index,
)
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.quality import score_documents, train_quality_model
from shelfwise.llm.simhash import near_duplicate_groups
from shelfwise.llm.token_files import ids_crc32, read_token_files, write_token_files
from shelfwise.llm.url_filter import classify_urls, create_url_rules
from shelfwise.scaling import repartition_scan_if_needed
from shelfwise.session import new_scratch_location

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix with source weights 5, 2, 1, 5, ..."""
    usage = mix_sources(_read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find the top ten others by fixed-point inner product."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return search_impact_index(build_impact_index(vectors), queries)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``, with the matching rule."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_url_rules(spark, URL_RULES)
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token files and return each document's offset, length and checksum."""
    return export_tokens(read_corpus_table(spark, data_dir, "documents"))


def export_tokens(
    docs: DataFrame, location: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to get each document's offset, length and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    location = location or new_scratch_location(spark, "tokens")
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(docs, location, tokenizer_path, END_ID)
    tokenized_docs = read_token_files(spark, location)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    scores = score_documents(docs, fit_corpus_quality_model(docs, data_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def fit_corpus_quality_model(docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Train a quality model on ``docs``, using the two thirds of labels that are not held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and maximum coverage."""
    matches = find_benchmark_matches(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    doc_ids = read_corpus_table(spark, data_dir, "documents").select("doc_id")
    doc_stats = doc_ids.join(match_stats, "doc_id", "left").fillna(
        0, ["n_items", "coverage"]
    )
    is_contaminated = (col("n_items") > 0).alias("contaminated")
    return doc_stats.select("doc_id", is_contaminated, "n_items", "coverage")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan_if_needed(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
