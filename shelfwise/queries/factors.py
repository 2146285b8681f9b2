"""Queries on the ALS factor model and the rating graph it is trained on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.operators import (
    catalog,
    evaluation,
    factor_ranking,
    graph,
    onboarding,
    ratings,
)
from shelfwise.plans import models, trials
from shelfwise.queries import shared_sql as sql
from shelfwise.queries.shop import Shop
from shelfwise.scaling import lookup, materialize
from shelfwise.session import new_scratch_location


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return the stored factors for each user and product in the training set."""
    return Shop(spark, data_dir).run(models.train_model, "reviews").factors


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict normalized and star-scale ratings for the user-product pairs in the feed."""
    shop = Shop(spark, data_dir)
    pairs = shop.feed.select(
        col("reviews_username").alias("username"), "asins"
    ).distinct()
    pairs_with_means = lookup(
        pairs, ratings.user_means(shop.ratings).drop("n_ratings"), "username"
    )
    scored = shop.run(models.train_model, "reviews").predict(pairs_with_means)
    return scored.withColumn("predicted_stars", col("prediction") * col("mean_rating"))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out ratings with predictions from a model trained on reviews and answers."""
    return Shop(spark, data_dir).run(models.compare_held_out, "reviews", "answers")


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten catalog products for each target user, with names and categories."""
    shop = Shop(spark, data_dir)
    model = shop.run(models.train_model, "reviews")
    catalog_df = materialize(shop.catalog)
    recommendations = factor_ranking.recommend_products(
        model, users=shop.waiting_users, catalog=catalog_df
    )
    return catalog.with_details(recommendations, catalog_df)


def als_recommend_all_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the model's top ten unrated products for every user."""
    reviews = Shop(spark, data_dir).location("reviews")
    output = new_scratch_location(spark, "model")
    models.train_model(spark, reviews, output)
    return models.publish_model_recommendations(
        spark, reviews, model=output, output=output
    )


def als_new_user_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per new user from their answers and the stored product factors."""
    shop = Shop(spark, data_dir)
    seed_ratings = materialize(onboarding.seed_ratings(shop.answers))
    return factor_ranking.recommend_to_new_users(
        shop.run(models.train_model, "reviews"), seed_ratings
    )


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model errors for the default and nearby hyperparameters, flagging the best."""
    return Shop(spark, data_dir).run(models.tune_model, "reviews")


def als_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's recall@10 on each user's held-out liked products."""
    shop = Shop(spark, data_dir)
    model = shop.run(models.train_model, "reviews")
    split = materialize(ratings.DEFAULT_SPLIT.apply(shop.ratings))
    train_ratings = ratings.get_train_split(split)
    recommendations = factor_ranking.recommend_products(
        model, catalog=shop.catalog, seen=train_ratings
    )
    return evaluation.recall_report(recommendations, split).drop("n_recommended")


def als_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten nearest neighbors in the latent factor space."""
    return factor_ranking.similar_products(
        Shop(spark, data_dir).run(models.train_model, "reviews")
    )


def als_product_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring users for each product, excluding those who have rated it."""
    shop = Shop(spark, data_dir)
    model = shop.run(models.train_model, "reviews")
    return factor_ranking.product_audience(model, seen=shop.ratings)


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend ALS and neighbor results into ten unrated products per user, with a popularity fallback."""
    return Shop(spark, data_dir).run(
        models.publish_hybrid_recommendations, "reviews", "answers"
    )


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four recommenders against the products users liked after the export."""
    return Shop(spark, data_dir).run(
        trials.backtest_recommenders, "reviews", "review_feed"
    )


def model_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model with one retrained with the feed and report which is serving."""
    return Shop(spark, data_dir).run(trials.refresh_model, "reviews", "review_feed")


def training_data_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model coverage and errors for five training data configurations."""
    return Shop(spark, data_dir).run(trials.compare_training_data, "reviews")


def holdout_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cold-start counts and baseline RMSEs for the held-out ratings."""
    split = ratings.split_ratings(
        ratings.normalize_ratings(Shop(spark, data_dir).ratings)
    )
    return evaluation.baseline_report(materialize(split.drop("rating", "mean_rating")))


HOLDOUT_BASELINE_REPORT_SQL = f"""WITH {sql.RATINGS}, {sql.NORMALIZED},
training AS (SELECT * FROM normalized_ratings WHERE {sql.IS_TRAIN_ROW}),
held_out AS (
    SELECT normalized, product_mean, username IN (SELECT username FROM training) AS knows_user
    FROM normalized_ratings
    LEFT JOIN (SELECT asins, avg(normalized) AS product_mean FROM training GROUP BY ALL)
    USING (asins) WHERE NOT {sql.IS_TRAIN_ROW})
SELECT CASE WHEN product_mean IS NULL THEN if(knows_user, 'new_product', 'both_new')
            ELSE if(knows_user, 'known', 'new_user') END AS coverage,
       count(*) AS n_ratings, sqrt(avg((normalized - 1) ** 2)) AS constant_rmse,
       sqrt(avg((normalized - coalesce(product_mean, 1)) ** 2)) AS product_mean_rmse
FROM held_out GROUP BY ALL"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-product graph's connected components; the model has no signal across them."""
    shop = Shop(spark, data_dir)
    seed_ratings = onboarding.seed_ratings(shop.answers)
    return graph.connected_components(ratings.union_ratings(shop.ratings, seed_ratings))


def rating_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's k-core: users and products with enough edges to fit four factors each."""
    return graph.k_core(Shop(spark, data_dir).ratings)
