"""Build the product catalog from the listing fields denormalized onto each review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, struct

from shelfwise.functions.parsing import split_categories
from shelfwise.functions.validation import any_check_failed, listing_checks
from shelfwise.scaling import lookup


def extract_products(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one product row per review with a key, name and categories, regardless of rating."""
    categories = split_categories(col("primary_categories")).alias("categories")
    valid_listings = reviews.filter(~any_check_failed(listing_checks()))
    return valid_listings.select("asins", "product_name", categories, *keep)


def build_catalog(products: DataFrame) -> DataFrame:
    """Deduplicate to one row per product, choosing the smallest name, then category list."""
    deduped = products.groupBy("asins").agg(F.min(_listing_version()).alias("version"))
    return deduped.select("asins", "version.*")


def catalog_conflicts(products: DataFrame) -> DataFrame:
    """Return every version of conflicting product listings, with ``n_rows`` and a ``kept`` flag."""
    versions = products.groupBy("asins", "product_name", "categories").agg(
        count("*").alias("n_rows")
    )
    conflicts = (
        versions.groupBy("asins")
        .agg(F.min(_listing_version()).alias("winner"), count("*").alias("n_versions"))
        .filter(col("n_versions") > 1)
    )
    is_selected = (_listing_version() == col("winner")).alias("kept")
    return lookup(versions, conflicts, "asins").select(*versions.columns, is_selected)


def product_categories(catalog: DataFrame) -> DataFrame:
    """Return one row per product and ``category``, with its 1-based ``position``."""
    exploded = catalog.select(
        "asins", posexplode("categories").alias("index", "category")
    )
    return exploded.select("asins", (col("index") + 1).alias("position"), "category")


def with_details(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each product's name and categories, dropping rows with no catalog match."""
    return lookup(df, catalog, "asins").select(
        *df.columns, "product_name", "categories"
    )


def with_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``product_name`` after ``asins``, dropping rows with no catalog match."""
    columns = list(df.columns)
    columns.insert(columns.index("asins") + 1, "product_name")
    return with_details(df, catalog).select(*columns)


def filter_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose product is in the catalog."""
    return lookup(df, catalog.select("asins"), "asins", "left_semi").select(*df.columns)


def _listing_version() -> Column:
    return struct("product_name", "categories")
