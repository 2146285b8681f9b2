"""The factor model: explicit-feedback alternating least squares on normalized ratings.

It minimizes the squared error of user-product dot products, plus ``regularization`` times each
vector's squared L2 norm times its number of ratings.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit

from shelfwise.functions.arithmetic import dot_product
from shelfwise.operators.keys import RATING_KEYS
from shelfwise.operators.least_squares import RatingBlocks
from shelfwise.operators.rating_pages import AlsSettings, solve_normal_equations
from shelfwise.scaling import lookup, materialize
from shelfwise.sources.store import Transaction, Snapshot

DEFAULT_ALS = AlsSettings()


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. ``factors`` has ``side``, ``key_text``, ``n_ratings`` and ``features``."""

    factors: DataFrame
    settings: AlsSettings

    @classmethod
    def read(cls, snapshot: Snapshot, prefix: str = "") -> "FactorModel":
        """Load a model saved by :meth:`write`."""
        factors = snapshot.read(f"{prefix}factors")
        return cls(factors, AlsSettings(**snapshot.properties[f"{prefix}als"]))

    def write(self, transaction: Transaction, prefix: str = "") -> "FactorModel":
        """Save the factors with their keys and settings, and return the reloaded model.

        Use ``prefix`` to store additional models alongside the serving model.
        """
        transaction.replace(f"{prefix}factors", self.factors)
        transaction.properties[f"{prefix}als"] = asdict(self.settings)
        return self.read(transaction, prefix)

    @property
    def users(self) -> DataFrame:
        """The user factors: ``username``, ``n_ratings`` and ``features``."""
        return self._side("user")

    @property
    def products(self) -> DataFrame:
        """The product factors: ``asins``, ``n_ratings`` and ``features``."""
        return self._side("product")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, dropping rows whose user or product is not in the model."""
        user_factors = self.users.select("username", col("features").alias("taste"))
        product_factors = self.products.select("asins", col("features").alias("traits"))
        joined = lookup(
            lookup(pairs, user_factors, "username"), product_factors, "asins"
        )
        prediction = dot_product(col("taste"), col("traits"), self.settings.rank)
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def fold_in(self, ratings: DataFrame) -> "FactorModel":
        """Fit a model for the users in the normalized ``ratings``, with product factors fixed."""
        users = materialize(_solve_user_factors(ratings, self.products, self.settings))
        return FactorModel(_union_factors(users, self.products), self.settings)

    def _side(self, side: str) -> DataFrame:
        key = col("key_text").alias(RATING_KEYS[side])
        return self.factors.filter(col("side") == side).select(
            key, "n_ratings", "features"
        )


def fit_factors(
    train_df: DataFrame, settings: AlsSettings = DEFAULT_ALS, concurrency: int = 1
) -> FactorModel:
    """Fit a model to ratings with a ``normalized`` column. Distinct keys never collide.

    ``concurrency`` is the number of fits sharing the cores. With more of them, each fit uses fewer
    tasks and shuffles less.
    """
    with RatingBlocks(train_df, settings.rank, concurrency) as blocks:
        return FactorModel(blocks.fit(settings), settings)


def _solve_user_factors(
    ratings: DataFrame, products: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve the normal equations for each user's factors, holding the product factors fixed."""
    rank = settings.rank

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        solved = solve_normal_equations(
            np.asarray(sums.flatten()).reshape(len(sums), -1), settings
        )
        return pa.FixedSizeListArray.from_arrays(solved.ravel(), rank).cast(
            pa.list_(pa.float64())
        )

    x, count = col("features"), F.count("*")
    gram_terms = [F.sum(x[i] * x[j]) for i in range(rank) for j in range(i, rank)]
    rhs_terms = [F.sum(x[i] * col("normalized")) for i in range(rank)]
    return (
        lookup(ratings, products.select("asins", "features"), "asins")
        .groupBy("username")
        .agg(
            count.alias("n_ratings"),
            array(count, *gram_terms, *rhs_terms).alias("sums"),
        )
        .select("username", "n_ratings", solve("sums").alias("features"))
    )


def _union_factors(users: DataFrame, products: DataFrame) -> DataFrame:
    factors = users.select(lit("user"), "*").union(products.select(lit("product"), "*"))
    return factors.toDF("side", "key_text", "n_ratings", "features")
