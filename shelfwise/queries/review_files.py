"""End-to-end jobs that start from the raw review CSV files."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import audience, intake, new_users
from shelfwise.queries import shared_sql as sql
from shelfwise.queries.shop import Shop


def reviews_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV files into 24 string columns, quarantining records with the wrong field count."""
    return Shop(spark, data_dir).run(intake.convert_review_files, "review_files")


REVIEWS_CSV_SCAN_SQL = f"WITH {sql.RECORDS} SELECT * FROM records"


def review_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into ratings and catalog tables and report record counts per file."""
    return Shop(spark, data_dir).run(intake.load_review_files, "review_files")


REVIEW_FILES_LOAD_SQL = f"""WITH {sql.RECORDS},
ratings AS ({sql.select_ratings("records", "file_id")}),
products AS ({sql.select_products("records", "file_id")})
SELECT file_id, n_records, n_records - n_whole AS n_malformed, n_ratings,
       n_whole - n_ratings AS n_unrated, n_products
FROM (SELECT file_id,
             (SELECT count(*) FROM lines WHERE file_id = f.file_id) AS n_records,
             (SELECT count(*) FROM records WHERE file_id = f.file_id) AS n_whole,
             (SELECT count(*) FROM ratings WHERE file_id = f.file_id) AS n_ratings,
             (SELECT count(DISTINCT asins) FROM products WHERE file_id = f.file_id) AS n_products
      FROM review_files f)"""


def questionnaire_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files' 100 most rated products, with five selected for the new-user questionnaire."""
    return Shop(spark, data_dir).run(new_users.build_questionnaire, "review_files")


def interest_profiles_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user from the CSV files: mean rating, like count and liked categories."""
    return Shop(spark, data_dir).run(audience.build_interest_profiles, "review_files")


INTEREST_PROFILES_BUILD_SQL = f"""WITH {sql.RECORDS}, ratings AS ({sql.select_ratings("records")}),
{sql.build_catalog_cte("records")}, {sql.LIKED}, {sql.VECTORS}, {sql.PROFILES}
SELECT * FROM profiles"""


def recommender_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten model-based recommendations per new user from the CSV files and answers."""
    return Shop(spark, data_dir).run(
        new_users.run_model_recommender, "review_files", "answers"
    )


def new_user_neighbor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten neighbor-based recommendations per new user from the CSV files and answers."""
    return Shop(spark, data_dir).run(
        new_users.run_neighbor_recommender, "review_files", "answers"
    )


NEW_USER_NEIGHBOR_RUN_SQL = f"""WITH {sql.RECORDS}, {sql.SEED_RATINGS},
ratings AS ({sql.select_ratings("records")} UNION ALL SELECT username, asins, rating FROM seeds),
{sql.build_catalog_cte("records")}, {sql.LIKED}, {sql.VECTORS},
queries AS (
    SELECT username AS query_user, category, n FROM vectors SEMI JOIN seeds USING (username)),
{sql.SIMILARITIES}, {sql.build_neighbors_cte("root_overlap", include_self=True)}, {sql.SCORES},
{sql.recommended()}
SELECT * EXCLUDE (liked_by) FROM recommended"""
