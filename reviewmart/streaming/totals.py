"""Streaming review counts by language, by game and creation date, and over a seven-day sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr
from pyspark.sql.streaming import DataStreamWriter

from reviewmart.functions.measures import game_name
from reviewmart.functions.times import utc_date, utc_timestamp
from reviewmart.operators.merging import MergedTable
from reviewmart.operators.ranking import top_per_group
from reviewmart.plans.reports.reports import sentiment_percentages
from reviewmart.sources.store import TableStore
from reviewmart.streaming.feeds import (
    fingerprinted_reviews,
    deduplicate_stream,
    exactly_once_writer,
)

LANGUAGE_SENTIMENT = MergedTable("language_verdicts", ["language"])
DAILY_REVIEWS = MergedTable("daily_reviews", ["day", "app_id"])
DAILY_ARRIVALS = MergedTable("daily_arrivals", ["day", "app_id"])

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def count_by_language(feed: DataFrame, location: str) -> DataStreamWriter:
    """Maintain review and recommendation counts per language."""

    def update_store(store: TableStore, batch_df: DataFrame) -> None:
        aggregates = [
            count("*").alias("reviews"),
            count_if("recommended").alias("recommended"),
        ]
        LANGUAGE_SENTIMENT.merge(store, batch_df.groupBy("language").agg(*aggregates))

    return exactly_once_writer(
        deduplicate_stream(fingerprinted_reviews(feed), ["language", "recommended"]),
        location,
        update_store,
    )


def language_sentiment(store: TableStore) -> DataFrame:
    """Return the current percentage of positive and negative reviews per language."""
    return LANGUAGE_SENTIMENT.read(store).select(
        "language", "reviews", *sentiment_percentages()
    )


def count_by_day_written(feed: DataFrame, location: str) -> DataStreamWriter:
    """Maintain counts per game and creation date. Late-arriving reviews update their date, however old it is."""

    def update_store(store: TableStore, batch_df: DataFrame) -> None:
        is_late = col("received_at") > utc_timestamp("timestamp_created") + expr(
            LATENESS_THRESHOLD
        )
        daily_counts = batch_df.groupBy(
            utc_date("timestamp_created").alias("day"), "app_id"
        ).agg(
            count("*").alias("reviews"),
            count_if(~col("recommended")).alias("negative_reviews"),
            count_if(is_late).alias("late_reviews"),
        )
        DAILY_REVIEWS.merge(store, daily_counts)

    columns = ["received_at", "app_id", "timestamp_created", "recommended"]
    return exactly_once_writer(
        deduplicate_stream(fingerprinted_reviews(feed), columns), location, update_store
    )


def daily_game_reviews(store: TableStore) -> DataFrame:
    """Return the current total, negative and late-arriving review counts per game and day."""
    return DAILY_REVIEWS.read(store).select(
        "app_id", "day", "reviews", "negative_reviews", "late_reviews"
    )


def count_by_day_received(feed: DataFrame, location: str) -> DataStreamWriter:
    """Maintain counts per game and arrival date, which can be rolled up into windows of any number of days."""

    def update_store(store: TableStore, batch_df: DataFrame) -> None:
        by_day = batch_df.groupBy(
            col("received_at").cast("date").alias("day"), "app_id"
        )
        DAILY_ARRIVALS.merge(store, by_day.agg(count("*").alias("reviews")))

    return exactly_once_writer(
        deduplicate_stream(fingerprinted_reviews(feed), ["received_at", "app_id"]),
        location,
        update_store,
    )


def trending_games(
    store: TableStore, catalog_entries: DataFrame, window_days: int = 7, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` games by reviews received, including ties, per sliding window starting at UTC midnight."""
    window_start = expr(
        f"explode(transform(sequence(0, {window_days - 1}), back -> date_sub(day, back)))"
    )
    windowed_df = DAILY_ARRIVALS.read(store).withColumn("window_start", window_start)
    window_counts = windowed_df.groupBy("window_start", "app_id").agg(
        F.sum("reviews").alias("reviews")
    )
    top_games = top_per_group(
        window_counts, ["window_start"], [desc("reviews")], top_n, with_ties=True
    )
    enriched_df = top_games.join(catalog_entries, "app_id", "left")
    return enriched_df.select(
        "window_start", "app_id", game_name().alias("name"), "reviews", "place"
    )
