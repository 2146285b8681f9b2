"""Secret detection: regexes extract candidates and a random forest filters out false positives.

The forest is trained on labelled findings with Spark ML and compiled into a single SQL expression.
Candidate extraction, features and scoring therefore use only built-in functions, and only a small
context window around each candidate is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm import secret_patterns as patterns
from shelfwise.scaling import materialize_as_table

CONTEXT_CHARS = 40
MAX_FINDINGS = 100_000
PREFIX_PATTERN = "|".join(prefix for prefix, _ in patterns.PREFIXED_PATTERNS.values())
CANDIDATE_PATTERN = "|".join(
    [
        rf"(?<![A-Za-z0-9])(?:{'|'.join(patterns.SECRET_FORMATS.values())}|(?<![_+/-]){patterns.OPAQUE_TOKEN_PATTERN})",
        *(prefix + value for prefix, value in patterns.PREFIXED_PATTERNS.values()),
    ]
)


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL expressions over the features; each predicts 1 (secret) or 0."""

    trees: tuple[str, ...]

    def vote(self) -> Column:
        """Return the fraction of trees that predict a secret."""
        return expr(" + ".join(self.trees)) / len(self.trees)


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Extract candidate credentials from the full texts for labelling or classification.

    Returns ``doc_id``, the column named by ``path`` as ``path``, ``kind``, ``value``, the code
    point offsets ``start`` (zero-based) and ``end`` (exclusive), and the ``before`` and ``after``
    context. Null and empty texts have no candidates. Null ids and paths are preserved, and rows
    are deduplicated by id, path and text.
    """
    matched_docs = docs.filter(col("text").rlike(CANDIDATE_PATTERN)).select(
        "doc_id",
        col(path).alias("path"),
        xxhash64("text").alias("digest"),
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias("matches"),
        split("text", CANDIDATE_PATTERN).alias("gaps"),
    )

    def add_context(match: Column, index: Column) -> Column:
        gap = col("gaps")[index]
        next_gap = col("gaps")[index + 1]
        return struct(
            index.alias("number"),
            match.alias("match"),
            (F.length(gap) + F.length(match)).alias("advance"),
            right(gap, lit(CONTEXT_CHARS)).alias("before"),
            F.left(next_gap, lit(CONTEXT_CHARS)).alias("after"),
        )

    key_cols = ["doc_id", "path", "digest"]
    prefix = regexp_extract("match", rf"\A(?:{PREFIX_PATTERN})(?=.)", 0)
    value = substr("match", F.length(prefix) + 1)
    kind = coalesce(
        *(
            when(value.rlike(rf"\A{regex}"), name)
            for name, regex in patterns.SECRET_FORMATS.items()
        ),
        *(
            when(prefix.rlike(regex), name)
            for name, (regex, _) in patterns.PREFIXED_PATTERNS.items()
        ),
        lit("opaque"),
    )
    end = F.sum("advance").over(Window.partitionBy(key_cols).orderBy("number"))
    return (
        matched_docs.select(*key_cols, inline(transform("matches", add_context)))
        .distinct()
        .select(
            "doc_id",
            "path",
            kind.alias("kind"),
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            concat("before", prefix).alias("before"),
            "after",
        )
    )


def train_secret_forest(
    findings: DataFrame,
    max_findings: int = MAX_FINDINGS,
    n_trees: int = 25,
    max_depth: int = 10,
    seed: int = 42,
) -> SecretForest:
    """Train a random forest on candidates with a boolean ``is_secret``, skipping null labels.

    At most ``max_findings`` rows are sampled by hash. If the sample has only one class, the forest
    always predicts it. If the sample is empty, every candidate is classified as a secret.
    """
    features = _feature_columns()
    sample_key = xxhash64(lit(seed), "value", "before", "after", "path").alias("lot")
    training_data = materialize_as_table(
        findings.filter(col("is_secret").isNotNull())
        .select(
            sample_key, col("is_secret").cast("int").alias("label"), *features.values()
        )
        .orderBy("lot", "label")
        .limit(max_findings)
    )
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SecretForest(("0" if min_label == 0 else "1",))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training_data
    )
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    ).fit(vectors)
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(
        tuple(_tree_to_sql(lines, list(features)) for lines in tree_dumps)
    )


def classify_candidates(
    candidates: DataFrame, forest: SecretForest, min_score: float = 0.5
) -> DataFrame:
    """Add the forest's ``score`` and an ``is_secret`` flag for scores of at least ``min_score``."""
    features = _feature_columns()
    scored = (
        candidates.withColumns(features)
        .withColumn("score", forest.vote())
        .drop(*features)
    )
    return scored.withColumn("is_secret", col("score") >= min_score)


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``start``, ``end`` and ``score`` for each detected secret.

    Values are omitted so that the report cannot leak them. A tied vote counts as a secret. Nulls
    and duplicates are handled as in :func:`find_candidates`, and empty input returns no rows.
    """
    scored = classify_candidates(find_candidates(docs, path), forest, min_score)
    # The generator blocks predicate pushdown. Without it, every split condition in every tree
    # would be rewritten to recompute its feature.
    finding = struct("doc_id", "kind", "start", "end", "score", "is_secret")
    return scored.select(inline(array(finding))).filter("is_secret").drop("is_secret")


def _feature_columns() -> dict[str, Column]:
    """Build the length, character transition, dictionary coverage, path and context features."""
    value = coalesce("value", lit(""))
    lower = F.lower(value)
    path = F.lower(coalesce("path", lit("")))
    context = F.lower(concat_ws(" ", "before", "after"))
    length = greatest(F.length(value), lit(1))

    def match_ratio(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    word_regex = "|".join(sorted(patterns.DICTIONARY, key=len, reverse=True))
    sequence_regex = "|".join(
        f"{c}{chr(ord(c) + 1)}" for c in "012345678abcdefghijklmnopqrstuvwxy"
    )
    features = {
        "n_chars": length,
        "digits": match_ratio(value, r"\d"),
        "capitals": match_ratio(value, "[A-Z]"),
        "punctuation": match_ratio(value, r"[^\w+/=-]"),
        "letter_digit_steps": match_ratio(lower, r"(?=[a-z]\d|\d[a-z])"),
        "case_steps": match_ratio(value, "(?=[a-z][A-Z]|[A-Z][a-z])"),
        "repeat_steps": match_ratio(value, r"(.)(?=\1)"),
        "successive_steps": match_ratio(lower, f"(?={sequence_regex})"),
        "common_steps": match_ratio(lower, f"(?={'|'.join(patterns.COMMON_BIGRAMS)})"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower, word_regex, "")) / length,
        "known_format": col("kind").isin(*patterns.SECRET_FORMATS),
        "announced": col("kind").isin(*patterns.PREFIXED_PATTERNS),
        **{
            name: context.rlike(pattern)
            for name, pattern in patterns.CONTEXT_PATTERNS.items()
        },
        **{
            name: path.rlike(pattern)
            for name, pattern in patterns.PATH_PATTERNS.items()
        },
    }
    return {
        name: coalesce(column.cast("double"), lit(0.0)).alias(name)
        for name, column in features.items()
    }


def _tree_to_sql(lines: Iterator[str], features: list[str]) -> str:
    """Convert a Spark ML tree's debug string ("If ... Else ... Predict") to nested SQL IFs."""
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return str(int(float(tokens[1])))
    left = _tree_to_sql(lines, features)
    next(lines)
    return f"IF({features[int(tokens[2])]} <= {tokens[4]}D, {left}, {_tree_to_sql(lines, features)})"
