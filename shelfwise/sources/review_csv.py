"""Read CSV review exports: a header followed by records of 24 text fields.

A location is either a folder of CSV files or, if its name ends in ``.parquet``, a table of
deliveries with one whole file per row. Both produce the same record schema: ``file_id`` (the
delivery ID or file path), the 24 fields by position, and ``malformed_text``, which is
null unless the record has the wrong number of fields.

Lines end in LF or CRLF. Empty lines are skipped, as is each file's first record, regardless of its
content. Quoted fields may contain commas, line breaks and doubled quotes. Backslashes are literal,
whitespace is not trimmed, and empty fields are null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
)

from shelfwise.scaling import repartition_scan_if_needed
from shelfwise.sources import schemas
from shelfwise.sources.csv_lines import assemble_records, with_file_metadata
from shelfwise.sources.tables import (
    STREAM_OPTIONS,
    is_parquet,
    read_table,
    stream_table,
)

RECORD_SCHEMA = f"{schemas.REVIEWS}, malformed_text string"
RECORD_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed_text",
    # A record with more fields than this fails the job instead of being marked as malformed.
    "maxColumns": "1000000",
}

_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n|\z))*+'
RECORD_PATTERN = rf"(?:\A\ufeff)?+({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read all records from the review files at ``location``, including malformed ones."""
    if is_parquet(location):
        return parse_records(
            repartition_scan_if_needed(
                read_table(spark, location, schemas.REVIEW_FILES)
            )
        )
    return parse_records(with_file_metadata(spark.read.text(location, lineSep="\n")))


def stream_review_text(spark: SparkSession, location: str) -> DataFrame:
    """Stream raw review files for :func:`parse_records`. A file never spans two micro-batches."""
    if is_parquet(location):
        return stream_table(spark, location, schemas.REVIEW_FILES)
    return with_file_metadata(
        spark.readStream.options(**STREAM_OPTIONS).text(location, lineSep="\n")
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``file_id`` of every review file at ``location``, even those with no records."""
    if is_parquet(location):
        return read_table(spark, location, schemas.REVIEW_FILES).select("file_id")
    # Scans skip empty files, so build the DataFrame from Spark's file listing, inside the JVM.
    jvm, scan = spark._jvm, spark.read.text(location)
    paths = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq()
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("file_id")


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse CSV records from whole files (``csv_text``) or from the lines of a text scan."""
    records = (
        _split_files_into_records(raw_df)
        if "csv_text" in raw_df.columns
        else assemble_records(raw_df)
    )
    fields = from_csv("line", RECORD_SCHEMA, RECORD_OPTIONS)
    # Filters are not pushed down through a generator, so each record is parsed only once.
    return records.select("file_id", inline(array(fields)))


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the records that have exactly 24 fields."""
    return records.filter(col("malformed_text").isNull()).drop("malformed_text")


def malformed(records: DataFrame) -> DataFrame:
    """Return the ``file_id`` and raw text of records with too few or too many fields."""
    return records.filter(col("malformed_text").isNotNull()).select(
        "file_id", "malformed_text"
    )


def _split_files_into_records(files_df: DataFrame) -> DataFrame:
    lines = array_remove(regexp_extract_all("csv_text", lit(RECORD_PATTERN)), "")
    numbered_df = files_df.select("file_id", posexplode(lines).alias("number", "line"))
    return numbered_df.filter(col("number") > 0)
