"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the
tables ``documents``, ``labels`` and ``benchmark``. All but the last return the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfwise.llm.decontamination import drop_contaminated
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.quality import filter_by_quality_score
from shelfwise.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    export_tokens,
    fit_corpus_quality_model,
)
from shelfwise.llm.simhash import drop_near_duplicates
from shelfwise.scaling import materialize_as_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier rejects. Without labels, all rows are kept.

    Each row is scored independently on its full text. Null text is treated as empty.
    """
    return filter_by_quality_score(docs, fit_corpus_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Null and empty texts form one group, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, anywhere and in any order.

    Null and empty texts are kept. Rows that share an id are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents so each source has its target share of the words.

    Rows keep their document's id, so output ids are not unique. Texts without words contribute
    nothing, duplicate rows count once, and a null source comes last when weights are assigned.
    """
    mixed = mix_sources(docs, SOURCE_WEIGHTS).documents()
    return mixed.withColumn("n_chars", length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row's token ids, including duplicates, then read back and summarize the rows.

    A null or empty text is encoded as just the end-of-text token.
    """
    return export_tokens(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Every stage accepts an empty table, and all but the last preserve extra columns.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
