"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from shelfwise.sources.schemas import REVIEW_COLUMNS

IS_VALID_RATING = r"""coalesce(
    regexp_full_match(reviews_rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(TRY_CAST(reviews_rating AS DOUBLE)), false)"""

IS_VALID_ANSWER = r"coalesce(regexp_full_match(answer, '\+?0*[1-5]'), false)"

IS_TRAIN_ROW = "left(md5('42:' || username || ':' || asins), 4) < 'cccd'"


def select_ratings(table: str, *extra_columns: str) -> str:
    """Build a SELECT statement that extracts valid ratings from a reviews table."""
    return f"""
    SELECT reviews_username AS username, asins,
           {", ".join(["TRY_CAST(reviews_rating AS DOUBLE) AS rating", *extra_columns])}
    FROM {table}
    WHERE reviews_username IS NOT NULL AND asins IS NOT NULL AND {IS_VALID_RATING}"""


def select_products(table: str, *extra_columns: str) -> str:
    """Build a SELECT statement that extracts product rows from a reviews table."""
    return f"""
    SELECT {", ".join(["asins", "product_name", *extra_columns])},
           CASE WHEN rtrim(primary_categories, ',') = '' THEN []
                ELSE string_split(rtrim(primary_categories, ','), ',') END AS categories
    FROM {table}
    WHERE asins IS NOT NULL AND product_name IS NOT NULL AND primary_categories IS NOT NULL"""


def build_catalog_cte(table: str) -> str:
    """Build the ``catalog`` CTE from a reviews table."""
    return f"""catalog AS (
    SELECT * FROM ({select_products(table)})
    QUALIFY row_number() OVER (PARTITION BY asins ORDER BY product_name, categories) = 1)"""


def build_string_hash_expr(column: str) -> str:
    """Build an expression for the signed 32-bit hash of a string column's UTF-16 code units."""
    code_units = f"""flatten(list_transform(
        list_transform(range(length({column})), lambda i: unicode({column}[i + 1])::BIGINT),
        lambda c: CASE WHEN c < 65536 THEN [c]
                       ELSE [55296 + (c - 65536) // 1024, 56320 + c % 1024] END))"""
    unsigned_hash = f"list_reduce([0] || {code_units}, lambda h, unit: (h * 31 + unit) % 4294967296)"
    return f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)::INTEGER"


def build_neighbors_cte(metric: str, *, include_self: bool) -> str:
    """Build the ``neighbors`` CTE from ``similarities``, ranked by ``metric``."""
    return f"""neighbors AS (
    SELECT query_user,
           row_number() OVER (PARTITION BY query_user
                              ORDER BY round({metric}, 9) DESC, username)::INTEGER AS rank,
           username, {metric} AS similarity
    FROM similarities WHERE {include_self} OR query_user <> username
    QUALIFY rank <= 10)"""


def recommended(*, unless_in: str | None = None) -> str:
    """Build the ``recommended`` CTE from ``scores`` and ``catalog``.

    If ``unless_in`` names a ratings table, its user-product pairs are excluded.
    """
    anti_join = (
        f"ANTI JOIN {unless_in} r ON r.username = s.query_user AND r.asins = s.asins"
    )
    return f"""recommended AS (
    SELECT query_user AS username,
           row_number() OVER (PARTITION BY query_user
                              ORDER BY round(score, 6) DESC, s.asins)::INTEGER AS rank,
           s.asins, product_name, score, liked_by
    FROM scores s JOIN catalog c ON c.asins = s.asins {anti_join if unless_in else ""}
    QUALIFY rank <= 10)"""


RATINGS = f"ratings AS ({select_ratings('reviews')})"

CATALOG = build_catalog_cte("reviews")

FEED_RATINGS = f"""feed_ratings AS (SELECT DISTINCT * FROM (
    {select_ratings("review_feed", "message_id", "received_at", "reviews_date")}))"""

SEED_RATINGS = f"""seeds AS (
    SELECT username, asins, TRY_CAST(right(answer, 1) AS DOUBLE) AS rating, attempt
    FROM answers WHERE {IS_VALID_ANSWER}
    QUALIFY row_number() OVER (PARTITION BY username, asins
                               ORDER BY attempt, answered_at, answer_id) = 1)"""

RATING_COUNTS = (
    "counts AS (SELECT asins, count(*) AS n_ratings FROM ratings GROUP BY asins)"
)

NORMALIZED = """normalized_ratings AS (
    SELECT *, avg(rating) OVER (PARTITION BY username) AS mean_rating,
           rating / avg(rating) OVER (PARTITION BY username) AS normalized
    FROM ratings QUALIFY mean_rating <> 0)"""

LIKED = """liked AS (
    SELECT username, asins, rating, avg(rating) OVER (PARTITION BY username) AS mean_rating
    FROM ratings QUALIFY rating >= mean_rating)"""

VECTORS = """mentions AS (
    SELECT username, unnest(categories) AS category FROM liked JOIN catalog USING (asins)),
vectors AS (SELECT username, category, count(*) AS n FROM mentions GROUP BY ALL)"""

INTERESTS = f"{RATINGS}, {CATALOG}, {LIKED}, {VECTORS}"

PROFILES = """profiles AS (
    SELECT username, n_ratings, mean_rating, n_liked, coalesce(interests, []) AS interests
    FROM (SELECT username, count(*) AS n_ratings, avg(rating) AS mean_rating
          FROM ratings GROUP BY ALL)
    JOIN (SELECT username, count(*) AS n_liked FROM liked GROUP BY ALL) USING (username)
    LEFT JOIN (SELECT username, list({category: category, n: n} ORDER BY category) AS interests
               FROM vectors GROUP BY ALL) USING (username))"""

TARGET_USER_QUERIES = """queries AS (
    SELECT username AS query_user, category, n
    FROM vectors SEMI JOIN target_users USING (username))"""

ALL_USER_QUERIES = (
    "queries AS (SELECT username AS query_user, category, n FROM vectors)"
)

SIMILARITIES = """similarities AS (
    SELECT query_user, username, count(*) AS n_shared,
           sum(a.n * b.n) / sqrt(sum(sqrt(a.n)) * any_value(b.roots)) AS root_overlap,
           sum(a.n * b.n) / sqrt(any_value(a.squares) * any_value(b.squares)) AS cosine
    FROM (SELECT *, sum(n * n) OVER (PARTITION BY query_user) AS squares FROM queries) a
    JOIN (SELECT *, sum(n * n) OVER (PARTITION BY username) AS squares,
                 sum(sqrt(n)) OVER (PARTITION BY username) AS roots FROM vectors) b
    USING (category) GROUP BY ALL)"""

SCORES = """scores AS (
    SELECT query_user, asins, count(*) AS n_votes,
           sum(similarity * rating) / sum(similarity) AS score,
           list_sort(list(DISTINCT username)) AS liked_by
    FROM neighbors JOIN liked USING (username) GROUP BY query_user, asins)"""

_CSV_FIELD = r'"(?:[^"]|"")*"|[^,]*'
_CSV_COLUMNS = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(REVIEW_COLUMNS, 1)
)

RECORDS = rf"""lines AS (
    SELECT file_id, unnest(list_filter(list_transform(
        regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\n])+'),
        lambda line: regexp_replace(line, '\r$', '')), lambda line: line <> '')[2:]) AS line
    FROM review_files),
split_lines AS (
    SELECT file_id, list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1),
        lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields FROM lines),
records AS (SELECT file_id, {_CSV_COLUMNS} FROM split_lines WHERE len(fields) = 24)"""
