"""URL filtering with allow and block rules, using only built-in Spark functions.

Each rule is indexed by one token that every matching URL must contain, choosing the least frequent
among the URLs. URLs are joined to this index on their tokens, and only the few candidate rules have
their regex evaluated. The cost per URL is therefore nearly independent of the number of rules.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    format_string,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    struct,
    translate,
    when,
)

from shelfwise.scaling import broadcast_if_small, lookup, materialize_as_table

# Added to every URL's tokens and used as the index key for rules with no required token.
WILDCARD_TOKEN = ""
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_url_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(inline(rows.cast(schema)))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule`` and ``verdict`` per ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path follows it up to ``?`` or ``#``. A rule (``host``, ``path``, ``verdict``) matches its host
    and all subdomains if its path is a prefix of the URL's path. ``*`` matches any text, and a
    trailing ``$`` anchors the end of the path. The longest rule takes precedence; ties prefer
    ``block`` over ``allow``, then the rule that sorts last. Unmatched URLs get ``default``.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated.
    Rows are deduplicated by id, host and path, and null ids are preserved. Rules with a null host
    or verdict are ignored, a null path matches every path, and duplicate rules count once. Empty
    ``pages`` input returns no rows.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    normalized_url = concat(lit("."), "host", lit("#"), "path")
    words = array_distinct(regexp_extract_all(normalized_url, lit(r"\w+"), 0))
    tokens = urls.withColumn("token", explode(array_append(words, WILDCARD_TOKEN)))

    rule_index = materialize_as_table(build_rule_index(rules, tokens))
    # Unlike rlike, regexp_instr reuses the compiled pattern across consecutive rows.
    matched_rule = when(regexp_instr(normalized_url, col("regex")) > 0, col("ruling"))
    return (
        lookup(tokens, broadcast_if_small(rule_index), "token", "left")
        .withColumn("ruling", matched_rule)
        .filter(col("regex").isNotNull() | (col("token") == WILDCARD_TOKEN))
        .groupBy(*urls.columns)
        .agg(F.max("ruling").alias("ruling"))
        .select(*urls.columns, "ruling.rule", "ruling.verdict")
        .fillna(default, "verdict")
    )


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each rule's ``regex`` and ``ruling`` by its rarest required ``token`` in ``tokens``.

    A token is required unless a wildcard or the unanchored end of the path could extend it. The
    regex is matched against ``.<host>#<path>``.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    pattern = regexp_replace(format_string("*.%s#%s*", host, path), r"\$\*\z", "")
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    # Atomic groups commit each wildcard to its first match, preventing catastrophic backtracking.
    regex = regexp_replace(
        format_string(r"\A%s\z", escaped), r"\*+([^*]*)", "(?>[^#]*?$1)"
    )
    required_tokens = regexp_extract_all(pattern, lit(r"(?<![\w*])\w++(?!\*)"), 0)
    rule = concat(host, path)
    rule_tokens = rules.dropna(subset=["host", "verdict"]).select(
        regex.alias("regex"),
        struct(length(rule).alias("length"), "verdict", rule.alias("rule")).alias(
            "ruling"
        ),
        explode_outer(required_tokens).alias("token"),
    )
    candidates = broadcast_if_small(rule_tokens.select("token"))
    counts = (
        lookup(tokens.select("token"), candidates, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"]
    return (
        lookup(rule_tokens, counts, "token", "left")
        .groupBy("regex", "ruling")
        .agg(coalesce(rarest_token, lit(WILDCARD_TOKEN)).alias("token"))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
