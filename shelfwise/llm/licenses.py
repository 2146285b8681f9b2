"""License detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is mapped to a sequence of sentence ids, one or more per sentence, and ordered rules
rewrite runs of ids into licenses. The scan is one pass of column expressions, without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from shelfwise.llm.license_rules import (
    CLASSES,
    LICENSE_CUE_PATTERN,
    OTHER_LICENSE,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

# Terminal punctuation before whitespace (except in "v." or a list number), or a line without words.
SENTENCE_END = r"(?:[.!?](?<!\bv\.)(?<![\n*#/]\s{0,8}\d\.)\s|\n[^\w\n]*+\n)\W*+"
UNRECOGNIZED = "_"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    cue: str | None = None,
) -> DataFrame:
    """Detect the licenses declared in each row's text.

    Returns ``doc_id``, the strictest ``license`` (ties broken by name), its ``license_class``, all
    ``licenses`` in order of appearance, and the matched ``sentence_ids``. Matching ignores case,
    punctuation, line wrapping and comment markers. Texts are not truncated.

    A text with no license, including a null or empty one, gets a null license, the class ``none``
    and empty arrays. There is one output row per input row, so duplicates and null ids are kept.

    ``cue`` is a prefilter regex used only for speed: it must match the raw form of every sentence
    that matches a pattern. The built-in ``patterns`` have a default; with custom patterns and no
    ``cue``, every sentence is checked.
    """
    if cue is None:
        cue = LICENSE_CUE_PATTERN if patterns == SENTENCE_PATTERNS else ""
    raw_sentences = split(
        when(col("text").rlike(cue), col("text")).otherwise(""), SENTENCE_END
    )
    sentence_ids = transform(
        transform(
            raw_sentences, lambda raw: when(raw.rlike(cue), _normalize_sentence(raw))
        ),
        lambda sentence: _match_sentence_ids(sentence, patterns),
    )
    rewritten = col("sequence")
    for rule in rules:
        rewritten = regexp_replace(rewritten, _rule_pattern(rule), f"<{rule.license}>")
    licenses = array_distinct(regexp_extract_all(rewritten, lit("<([^>]+)>")))
    has_match = col("sequence").rlike("[A-Z]")

    class_by_license = {rule.license: rule.license_class for rule in rules}
    strictest_first = sorted(
        class_by_license,
        key=lambda name: (-CLASSES.index(class_by_license[name]), name),
    )
    strictest = get(array_intersect(lit(strictest_first), "licenses"), 0)
    class_map = map_from_arrays(
        lit(list(class_by_license)), lit(list(class_by_license.values()))
    )
    return (
        docs.select("doc_id", array_join(sentence_ids, " ").alias("sequence"))
        .withColumn("licenses", when(has_match, licenses).otherwise(array()))
        .select(
            "doc_id",
            strictest.alias("license"),
            coalesce(class_map[strictest], lit("none")).alias("license_class"),
            "licenses",
            regexp_extract_all("sequence", lit(r"[A-Z]\w*"), 0).alias("sentence_ids"),
        )
    )


def _normalize_sentence(sentence: Column) -> Column:
    normalized = trim(regexp_replace(lower(sentence), "[^a-z0-9]+", " "))
    return replace(normalized, lit("licence"), lit("license"))


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return a normalized sentence's space-separated ids. ``sentence`` is null if it had no cue."""
    matched_ids = concat_ws(
        " ", *(when(sentence.rlike(p), name) for name, p in patterns.items())
    )
    fallback = when(sentence.rlike(OTHER_LICENSE), "OTHER_LICENSE").otherwise(
        UNRECOGNIZED
    )
    return (
        when(sentence.isNull(), UNRECOGNIZED)
        .when(matched_ids != "", matched_ids)
        .otherwise(fallback)
    )


def _rule_pattern(rule: Rule) -> str:
    """Build a regex matching a rule's sentence ids consecutively; ids ending in ``?`` are optional.

    "All rights reserved" just before a license is part of its copyright line, so it is consumed too.
    """
    first, *rest = rule.sentences.split()
    rest_pattern = "".join(
        f"(?: {name[:-1]})?" if name[-1] == "?" else f" {name}" for name in rest
    )
    return rf"(?<!\S)(?:RESERVED )?{first}{rest_pattern}(?!\S)"
