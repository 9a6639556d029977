"""Maintenance jobs that load a data folder's export into scratch storage and then apply its feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewmart.plans.inputs import InputTables
from reviewmart.plans.load.build import append_reviews
from reviewmart.plans.load.cleaning import GAME_ATTRIBUTES, clean_reviews
from reviewmart.plans.load.dimensions import LIST_COLUMNS
from reviewmart.plans.load.queries import FACT_KEYS, build_scratch_warehouse
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.plans.maintenance import current, history, staging, summary
from reviewmart.plans.maintenance.backfill import backfill_late_games
from reviewmart.schemas import ROW_NO
from reviewmart.sources.deliveries import split_into_deliveries
from reviewmart.sources.scratch import scratch_path


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the review feed to a stored warehouse in two batches and return the keys of the new facts."""
    data = InputTables(spark, data_dir)
    initial_load = build_scratch_warehouse(data)
    for batch in split_into_deliveries(data.review_feed, 2):
        append_reviews(batch, initial_load.location)
    return (
        Warehouse(spark, initial_load.location)
        .joined_facts(since=initial_load.version)
        .select(*FACT_KEYS)
    )


def dimension_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored author dimension with the feed's authors, preserving existing ids."""
    data = InputTables(spark, data_dir)
    location = scratch_path(spark, "authors")
    initial_authors = staging.register_authors(data.raw_reviews, location).read(
        "dim_author"
    )
    all_authors = staging.register_authors(data.review_feed, location).read(
        "dim_author"
    )
    return all_authors.withColumn(
        "is_new",
        col("id") > initial_authors.selectExpr("coalesce(max(id), 0)").scalar(),
    )


def append_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the export, then the feed with schema evolution. The feed's extra column is null for export rows."""
    data = InputTables(spark, data_dir)
    location = scratch_path(spark, "staging")
    staging.stage_delivery(data.raw_reviews, location)
    staged_reviews = staging.stage_delivery(data.review_feed, location).read(
        staging.STAGED_REVIEWS
    )
    value_columns = [
        "app_id",
        "author_steamid",
        "language",
        "timestamp_created",
        "recommended",
    ]
    return staged_reviews.select(ROW_NO, "received_at", *value_columns)


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the review feed and return the current review for each author and game."""
    data = InputTables(spark, data_dir)
    location = scratch_path(spark, "current")
    current.store_current_reviews(data.raw_reviews, location)
    current_reviews = current.CURRENT_REVIEWS.read(
        current.upsert_reviews(data.review_feed, location)
    )
    value_columns = [
        "timestamp_updated",
        "recommended",
        "votes_helpful",
        "author_playtime_forever",
    ]
    return current_reviews.select(
        *current.REVIEW_KEY, ROW_NO, *value_columns, "outcome"
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog feed and return the current row for each game."""
    data = InputTables(spark, data_dir)
    location = scratch_path(spark, "current")
    current.store_current_games(data.raw_catalog, location)
    current_games = current.CURRENT_GAMES.read(
        current.upsert_games(data.catalog_feed, location)
    )
    return current_games.select("appid", *GAME_ATTRIBUTES, "changed_at", "outcome")


def game_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each game's name and list attributes, with its validity period."""
    data = InputTables(spark, data_dir)
    store = history.store_game_history(
        data.entries, data.catalog_feed, scratch_path(spark, "history")
    )
    return store.read(history.GAME_HISTORY)


def reviews_with_game_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed review with its game's name and genres as of the review's creation time."""
    data = InputTables(spark, data_dir)
    return history.with_game_as_of(
        clean_reviews(data.review_feed), data.entries, data.catalog_feed
    )


def late_game_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving games from the catalog feed and return the playtime facts added to the warehouse."""
    data = InputTables(spark, data_dir)
    location = build_scratch_warehouse(data).location
    new_facts = backfill_late_games(data.catalog_feed, location)
    list_attributes = {
        f"{dimension}_id": [f"name AS {dimension}"] for dimension in LIST_COLUMNS
    }
    enriched_facts = Warehouse(spark, location).describe(
        new_facts, game_id=["name"], **list_attributes
    )
    return enriched_facts.select(
        "author_playtime_id", "game_id", "name", *LIST_COLUMNS, "playtime_forever"
    )


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary per game and month after incrementally refreshing it with the review feed."""
    data = InputTables(spark, data_dir)
    location = scratch_path(spark, "summary")
    summary.build_summary(data.raw_reviews, location)
    return summary.read_summary(summary.refresh_summary(data.review_feed, location))
