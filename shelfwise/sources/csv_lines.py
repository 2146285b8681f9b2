"""Assemble multiline CSV records from text lines, processing each file's splits in parallel.

A line break inside quotes doesn't end a record, and whether a line starts inside quotes depends on
all preceding lines. However, a line's final quote state can be computed independently for both
possible initial states. These transitions are composed within each split and then across splits.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    input_file_block_start,
    input_file_name,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

_QUOTED = r'(?:"[^"]*+")*+'
ENDS_IN_QUOTES = rf'\A(?:{_QUOTED}(?!")[^,]*+,)*+{_QUOTED}"'
SPLIT_KEYS = ("file_id", "split")


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Add the file path and split offset to each line of a batch or streaming text scan."""
    metadata_cols = input_file_name().alias("file_id"), input_file_block_start().alias(
        "split"
    )
    return lines.select(*metadata_cols, col("value").alias("line"))


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return the ``file_id`` and text (``line``) of every record except each file's header.

    ``lines`` must come directly from :func:`with_file_metadata`, split on LF. Empty lines between
    records are skipped.
    """
    split_window = Window.partitionBy(*SPLIT_KEYS).orderBy("serial")
    file_window = Window.partitionBy("file_id").orderBy("split", "serial")
    transitions = lines.withColumns(
        {
            "serial": monotonically_increasing_id(),
            "from_outside": col("line").rlike(ENDS_IN_QUOTES),
            "from_inside": concat(lit('"'), "line").rlike(ENDS_IN_QUOTES),
        }
    )
    line_states = transitions.withColumns(_cumulative_quote_state(split_window))
    split_transitions = line_states.groupBy(*SPLIT_KEYS).agg(
        F.max("serial").alias("serial"),
        *(
            max_by(name, "serial").alias(name)
            for name in ("from_outside", "from_inside")
        ),
    )
    start_states = split_transitions.withColumns(
        _cumulative_quote_state(file_window)
    ).select(
        *SPLIT_KEYS,
        lag("from_outside", 1, False).over(file_window).alias("starts_inside"),
    )
    is_open = when(col("starts_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    fragments = _merge_continuation_lines(
        line_states.join(start_states, list(SPLIT_KEYS)).withColumn("open", is_open),
        split_window,
        SPLIT_KEYS,
    )

    # A split's first and last fragments may belong to records that span splits, and one of its
    # first two may be the header. Only these are shuffled to a single task per file.
    text = regexp_replace("line", r"\r\z", "")
    fragments = (
        fragments.withColumn("first", row_number().over(split_window) == 1)
        .filter(col("first") | (text != ""))
        .withColumn("at_edge", col("open") | (row_number().over(split_window) <= 2))
    )
    boundary_records = (
        _merge_continuation_lines(
            fragments.filter("at_edge"), file_window, SPLIT_KEYS[:1]
        )
        .filter(text != "")
        .withColumn("number", row_number().over(file_window))
        .filter(col("number") > 1)
    )
    interior_df, boundary_df = (
        df.select("file_id", text)
        for df in (fragments.filter("NOT at_edge"), boundary_records)
    )
    return interior_df.union(boundary_df).toDF("file_id", "line")


def _cumulative_quote_state(window: WindowSpec) -> dict[str, Column]:
    """Compute whether the text up to each row ends inside quotes, for both initial states.

    Each row preserves the state, toggles it, or resets it to a constant. The current state is
    therefore the most recent reset value, inverted once for every toggle since.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    is_toggled = count_if(from_outside & ~from_inside).over(window) % 2 == 1
    last_reset = last(
        when(from_outside == from_inside, from_outside != is_toggled), ignorenulls=True
    ).over(window)
    return {
        "from_outside": coalesce(last_reset, lit(False)) != is_toggled,
        "from_inside": coalesce(last_reset, lit(True)) != is_toggled,
    }


def _merge_continuation_lines(
    df: DataFrame, window: WindowSpec, partition_keys: tuple[str, ...]
) -> DataFrame:
    """Concatenate each row that ends inside quotes (``open``) with the next row."""
    position = struct("split", "serial")
    start_cols = [
        f"start.{name}" for name in ("split", "serial") if name not in partition_keys
    ]
    is_record_start = ~lag("open", 1, False).over(window)
    sorted_lines = sort_array(collect_list(struct(position, "line")))
    return (
        df.withColumn("start", F.max(when(is_record_start, position)).over(window))
        .groupBy(*partition_keys, "start")
        .agg(
            array_join(sorted_lines["line"], "\n").alias("line"),
            max_by("open", position).alias("open"),
        )
        .select(*partition_keys, *start_cols, "line", "open")
    )
