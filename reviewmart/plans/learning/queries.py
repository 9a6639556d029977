"""Entry points that run the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reviewmart.plans.inputs import InputTables
from reviewmart.plans.learning import forecasts, outcomes, segments, suggestions, text
from reviewmart.plans.load.cleaning import clean_reviews


def predict_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the recommendation probability for reviews from 2020 onward, training on earlier reviews."""
    return outcomes.predict_recommendation(InputTables(spark, data_dir).reviews)


def predict_post_review_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict post-review playtime for reviews from 2020 onward, training on earlier reviews."""
    return outcomes.predict_post_review_play(InputTables(spark, data_dir).reviews)


def predict_helpful_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the helpful vote probability for reviews from 2020 onward, to rank them before they receive votes."""
    reviews_with_length = InputTables(spark, data_dir).raw_reviews.withColumn(
        "text_length", length("review_text")
    )
    return outcomes.predict_helpful_review(clean_reviews(reviews_with_length))


def review_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the recommendation probability for reviews from 2020 onward, using only the review text."""
    return text.predict_verdict_from_text(
        clean_reviews(InputTables(spark, data_dir).raw_reviews, keep_text=True)
    )


def recommend_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new games per author, holding out the latest like of authors with at least three likes."""
    training_likes, _ = suggestions.split_likes(
        InputTables(spark, data_dir).complete_reviews
    )
    return suggestions.generate_recommendations(training_likes)


def suggestion_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate at k = 1 to 10 on held-out likes to monitor model quality."""
    training_likes, held_out_likes = suggestions.split_likes(
        InputTables(spark, data_dir).complete_reviews
    )
    return suggestions.compute_hit_rates(
        suggestions.generate_recommendations(training_likes), held_out_likes
    )


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments by activity, recommendation rate, playtime and library size."""
    return segments.cluster_authors(InputTables(spark, data_dir).reviews)


def forecast_game_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each game's monthly review count for the next three months."""
    return forecasts.forecast_reviews(InputTables(spark, data_dir).reviews)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backtest error of each retention factor over the last three quarters."""
    return forecasts.backtest_forecasts(InputTables(spark, data_dir).reviews)
