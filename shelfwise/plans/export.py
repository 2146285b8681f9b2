"""Access to the stored review export, the input to most jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.operators.catalog import build_catalog, extract_products
from shelfwise.operators.interests import Interests, interest_vectors
from shelfwise.operators.ratings import extract_ratings, liked_ratings
from shelfwise.sources import schemas
from shelfwise.sources.review_csv import filter_well_formed
from shelfwise.sources.store import Store
from shelfwise.sources.tables import is_parquet, read_table

USERNAME_COLUMN = "reviews_username"


class ReviewExport:
    """Raw ``reviews`` and the tables derived from them.

    ``location`` is a Parquet table, or the output of ``convert_review_files``, and ``user_column``
    is the user key. The first access to ``liked`` or ``vectors`` computes the user means eagerly;
    everything else is evaluated lazily.
    """

    def __init__(
        self, spark: SparkSession, location: str, user_column: str = USERNAME_COLUMN
    ):
        self.user_column = user_column
        if not is_parquet(location) and "records" in (
            snapshot := Store(spark, location).snapshot()
        ):
            self.reviews = filter_well_formed(snapshot.read("records")).drop("file_id")
        else:
            self.reviews = read_table(spark, location, schemas.REVIEWS)

    @cached_property
    def ratings(self) -> DataFrame:
        """The valid ratings, cast to double."""
        return extract_ratings(self.reviews, user_column=self.user_column)

    @cached_property
    def catalog(self) -> DataFrame:
        """The product catalog, with one row per product."""
        return build_catalog(extract_products(self.reviews))

    @cached_property
    def liked(self) -> DataFrame:
        """The ratings at or above their user's mean."""
        return liked_ratings(self.ratings)

    @cached_property
    def vectors(self) -> DataFrame:
        """Every user's interest vector."""
        return interest_vectors(self.liked, self.catalog)

    @cached_property
    def users(self) -> DataFrame:
        """The ``username`` of every review, including invalid reviews."""
        return self.reviews.select(col(self.user_column).alias("username"))

    def compute_interests(self) -> Interests:
        """Run the Spark jobs that compute the neighborhood recommender's inputs."""
        return Interests.build(self.ratings, self.catalog)
