"""Format conversations for training with round-trip validation, using only Spark built-ins.

Every turn is rendered, parsed and compared with its source. Only turns that fail the round trip are
retried with stronger escaping, so all others stay verbatim. The escaping levels are:

1. No escaping.
2. Insert a backslash after the first character of each control string.
3. Also add a backslash where a control string already looks escaped. This always round-trips.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    instr,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from shelfwise.scaling import (
    broadcast_if_small,
    lookup,
    materialize_as_table,
    materialize_lookup,
    with_row_index,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opener``, role, ``separator``, text, ``closer`` and a newline.

    The three delimiters and the ``reserved`` strings are control strings, which never appear
    unescaped in rendered content.
    """

    opener: str = "<turn>"
    separator: str = "<text>"
    closer: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars.intersection(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "A control string needs two characters or more, no backslash, and a first"
                " character that occurs in control strings only in first place."
            )
        if any(a.startswith(b) for a, b in permutations(self.controls, 2)):
            raise ValueError("No control string may begin with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings."""
        return self.opener, self.separator, self.closer, *self.reserved

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn with the lowest escaping level that round-trips."""
        source = array(struct(role.alias("role"), text.alias("text")))
        attempts = [self._frame(role, text)] + [
            self._frame(
                self._escape(role, backslashes), self._escape(text, backslashes)
            )
            for backslashes in ("", r"\\*+")
        ]
        return coalesce(
            *(when(self.parse(attempt) == source, attempt) for attempt in attempts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into (``role``, ``text``) turns, up to the first malformed one.

        The parser reads from left to right without backtracking.
        """
        first_chars = "".join(re.escape(control[0]) for control in self.controls)
        content = f"((?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, self.controls))})[{first_chars}])*+)"
        opener, separator, closer = map(re.escape, self.controls[:3])
        pattern = lit(rf"\G{opener}{content}{separator}{content}{closer}\n")

        def to_turn(role: Column, text: Column) -> Column:
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return zip_with(
            *(regexp_extract_all(formatted, pattern, n) for n in (1, 2)), to_turn
        )

    def unescape(self, content: Column) -> Column:
        """Take one backslash out of every escaped control string."""
        patterns = (
            rf"(?<={re.escape(c[0])}\\)(?=\\*+{re.escape(c[1:])})"
            for c in self.controls
        )
        return regexp_replace(content, rf"\\(?:{'|'.join(patterns)})", "")

    def _escape(self, content: Column, backslashes: str) -> Column:
        quote = re.escape
        patterns = (
            f"(?<={quote(c[0])})(?={backslashes}{quote(c[1:])})" for c in self.controls
        )
        return regexp_replace(content, "|".join(patterns), r"\\")

    def _frame(self, role: Column, text: Column) -> Column:
        suffix = lit(f"{self.closer}\n")
        return concat(lit(self.opener), role, lit(self.separator), text, suffix)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 512,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part`` (zero-based), the conversation's ``n_parts``, the ``formatted``
    text and its ``loss_spans``: the zero-based code point range ``[start, end)`` of the text of
    each turn whose role is in ``loss_roles``. A part holds at most ``part_turns`` turns, so a
    typical conversation is one row and a very long one is spread across tasks. Each formatted part
    is parsed again, and the query fails if it differs from its source.

    Null roles and texts are treated as empty, and text is never truncated. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows become repeated turns. Rows with
    a null id form one conversation. Empty input returns no rows.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    part_window = Window.partitionBy("key").orderBy(*_turn_order())
    end = F.sum(length("rendered")).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    header_length = instr("rendered", template.separator) - 1 + len(template.separator)
    text_span = struct(
        (col("end") - length("rendered") + header_length).alias("start"),
        (col("end") - len(template.closer) - 1).alias("end"),
    )
    loss_span = when(col("role").isin(list(loss_roles)), text_span).alias("span")
    entry = struct("end", "rendered", loss_span, struct("role", "text").alias("source"))
    formatted = array_join("entries.rendered", "")
    validated = when(
        template.parse(formatted) == col("entries.source"), formatted
    ).otherwise(
        raise_error(
            format_string("Conversation %s does not parse back.", "key.conv_id")
        )
    )
    # Use a struct key: as a separate column, a literal part would be constant-folded and the texts
    # shuffled twice.
    key = struct("conv_id", "part", "n_parts").alias("key")
    return (
        _assign_parts(turns.select("conv_id", "turn", role, text), part_turns)
        .select(key, "turn", "role", "text")
        .repartition("key")
        .withColumn("rendered", template.render(col("role"), col("text")))
        .withColumn("end", end)
        .groupBy("key")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .withColumns(
            {"formatted": validated, "loss_spans": array_compact("entries.span")}
        )
        .select("key.*", "formatted", "loss_spans")
    )


def chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit counts and checksums from formatted text and spans, one row per conversation.

    ``turns_sha256`` covers role, newline, text and newline for all ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Single-part
    conversations are hashed before the shuffle. Partial SHA-256 digests cannot be merged, so all
    parts of a longer conversation are collected in one task.
    """
    is_single_part = col("n_parts") == 1

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            col("formatted").substr(span.start + 1, span.end - span.start)
        )

    def prehash(text: Column) -> Column:
        return when(is_single_part, sha2(text, 256)).otherwise(text)

    def finalize_digest(field: str) -> Column:
        combined = array_join(col("parts")[field], "")
        return when(is_single_part, combined).otherwise(sha2(combined, 256))

    turns = template.parse(col("formatted"))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = array_join(transform("loss_spans", extract_span_text), "")
    part_payload = struct(
        "part",
        prehash(array_join("lines", "")).alias("lines"),
        prehash(col("loss")).alias("loss"),
    )
    return (
        chats.withColumns({"lines": lines, "loss": loss_text})
        .groupBy("conv_id", "n_parts")
        .agg(
            F.sum(size("lines")).alias("n_turns"),
            F.sum(length("loss")).alias("loss_chars"),
            F.sum(length("formatted")).alias("formatted_chars"),
            sort_array(collect_list(part_payload)).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            finalize_digest("lines").alias("turns_sha256"),
            "loss_chars",
            finalize_digest("loss").alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add each row's ``part`` and its conversation's ``n_parts``.

    Only conversations with more than ``part_turns`` rows need a distributed sort and row index.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.withColumn("conversation", struct("conv_id"))
    sizes = keyed.groupBy("conversation").agg(
        ceil(count("*") / part_turns).alias("n_parts")
    )
    long_chats = materialize_as_table(sizes.filter(col("n_parts") > 1))
    defaults = lit(0).cast("long").alias("part"), lit(1).cast("long").alias("n_parts")
    if long_chats.isEmpty():
        return turns.select("*", *defaults)

    long_chats = broadcast_if_small(long_chats)
    # Using the source partition id as the last sort key lets identical rows go to different tasks.
    tagged = lookup(
        keyed.withColumn("origin", spark_partition_id()), long_chats, "conversation"
    )
    indexed = with_row_index(tagged, ["conv_id", *_turn_order(), "origin"])
    starts = indexed.groupBy("conversation").agg(F.min("position").alias("start"))
    part = expr(f"(position - start) div {part_turns}").alias("part")
    split = lookup(indexed, materialize_lookup(starts), "conversation")
    unsplit = lookup(keyed, long_chats, "conversation", "left_anti").select(
        *turns.columns, *defaults
    )
    return unsplit.union(split.select(*turns.columns, part, "n_parts"))
