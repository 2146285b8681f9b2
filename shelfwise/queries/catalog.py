"""Product catalog and key encoding queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog
from shelfwise.plans import audits, upkeep
from shelfwise.queries import shared_sql as sql
from shelfwise.queries.shop import Shop


def products_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product key, name and category list from each review."""
    return catalog.extract_products(Shop(spark, data_dir).reviews)


PRODUCTS_EXTRACT_SQL = sql.select_products("reviews")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the catalog, deduplicated to one row per product."""
    return Shop(spark, data_dir).run(upkeep.publish_catalog, "reviews")


PRODUCT_CATALOG_SQL = f"WITH {sql.CATALOG} SELECT * FROM catalog"


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalog product's categories into rows, with their list positions."""
    return catalog.product_categories(Shop(spark, data_dir).catalog)


PRODUCT_CATEGORIES_SQL = f"""WITH {sql.CATALOG}
SELECT asins, generate_subscripts(categories, 1)::INTEGER AS position,
       unnest(categories) AS category
FROM catalog"""


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with conflicting names or categories, flagging the version that is retained."""
    return catalog.catalog_conflicts(
        catalog.extract_products(Shop(spark, data_dir).reviews)
    )


CATALOG_CONFLICTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY asins ORDER BY product_name, categories) = 1 AS kept
FROM (SELECT *, count(*) AS n_rows FROM ({sql.select_products("reviews")}) GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY asins) > 1"""


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest listings and return the catalog with each row's change type."""
    return Shop(spark, data_dir).run(upkeep.update_catalog, "reviews", "review_feed")


CATALOG_UPSERT_SQL = f"""WITH {sql.CATALOG},
latest AS (
    SELECT * FROM ({sql.select_products("review_feed", "received_at", "message_id")})
    QUALIFY row_number() OVER (PARTITION BY asins ORDER BY received_at DESC, message_id DESC) = 1)
SELECT asins, coalesce(l.product_name, c.product_name) AS product_name,
       coalesce(l.categories, c.categories) AS categories,
       CASE WHEN c.asins IS NULL THEN 'inserted'
            WHEN l.product_name <> c.product_name OR l.categories <> c.categories THEN 'updated'
            ELSE 'unchanged' END AS change
FROM catalog c FULL JOIN latest l USING (asins)"""


def encode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's 32-bit hash id and the number of keys sharing it, to detect collisions."""
    return Shop(spark, data_dir).run(audits.audit_key_hashes, "reviews")


ENCODE_KEYS_SQL = f"""WITH keys AS (
    SELECT 'user' AS kind, reviews_username AS key_text FROM reviews
    UNION SELECT 'product', asins FROM reviews
    UNION SELECT 'listing', id FROM reviews)
SELECT *, count(*) OVER (PARTITION BY kind, key_id) AS n_sharing
FROM (SELECT *, {sql.build_string_hash_expr("key_text")} AS key_id FROM keys WHERE key_text IS NOT NULL)"""


def key_index_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a collision-free index of user and product ids and extend it with the feed's new keys."""
    return Shop(spark, data_dir).run(upkeep.update_key_index, "reviews", "review_feed")


KEY_INDEX_EXTEND_SQL = """WITH keys AS (
    SELECT 'user' AS kind, reviews_username AS key_text, false AS in_feed FROM reviews
    UNION SELECT 'product', asins, false FROM reviews
    UNION SELECT 'user', reviews_username, true FROM review_feed
    UNION SELECT 'product', asins, true FROM review_feed)
SELECT kind, key_text,
       row_number() OVER (PARTITION BY kind ORDER BY bool_and(in_feed), key_text) - 1 AS key_index,
       bool_and(in_feed) AS is_new
FROM keys WHERE key_text IS NOT NULL GROUP BY kind, key_text"""
