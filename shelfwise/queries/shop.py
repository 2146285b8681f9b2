"""Access to the shop's tables, stored in one directory as ``<table>.parquet``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.plans.export import ReviewExport
from shelfwise.session import new_scratch_location
from shelfwise.sources import schemas
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_table


class Shop(ReviewExport):
    """The review export and its related tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        super().__init__(spark, self.location("reviews"))

    def location(self, table_name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.data_dir}/{table_name}.parquet"

    @property
    def feed(self) -> DataFrame:
        """Review feed messages received after the export."""
        return read_table(self.spark, self.location("review_feed"), schemas.REVIEW_FEED)

    @property
    def answers(self) -> DataFrame:
        """Raw questionnaire answers from new users."""
        return read_table(self.spark, self.location("answers"), schemas.ANSWERS)

    @property
    def waiting_users(self) -> DataFrame:
        """Pending recommendation requests from users."""
        return read_table(
            self.spark, self.location("target_users"), schemas.TARGET_USERS
        )

    @property
    def feeling_words(self) -> DataFrame:
        """The shop's sentiment lexicon."""
        return read_table(
            self.spark, self.location("feeling_words"), schemas.FEELING_WORDS
        )

    def run[Result](self, job: Callable[..., Result], *table_names: str) -> Result:
        """Run a batch job on the named tables, writing to a new scratch location."""
        output_path = new_scratch_location(self.spark, job.__name__)
        return job(self.spark, *map(self.location, table_names), output_path)

    def replay(self, job: Callable[..., StreamingQuery], *table_names: str) -> Store:
        """Run a streaming job on the named tables to completion and return its output store."""
        output_path = new_scratch_location(self.spark, job.__name__)
        job(
            self.spark, *map(self.location, table_names), output_path
        ).awaitTermination()
        return Store(self.spark, output_path)
