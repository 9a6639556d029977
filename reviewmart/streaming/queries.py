"""Run the streaming jobs by replaying a data directory's archived feeds. Each query returns its final result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and
from pyspark.sql.streaming import DataStreamWriter

from reviewmart.plans.inputs import InputTables
from reviewmart.plans.load.build import ensure_warehouse
from reviewmart.plans.load.queries import restored_csv_folder
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.schemas import CATALOG_FEED_FIELDS, REVIEW_FEED_FIELDS
from reviewmart.sources.csv_files import archived_file_no
from reviewmart.sources.folders import Folder
from reviewmart.sources.scratch import scratch_path
from reviewmart.sources.store import TableStore
from reviewmart.streaming import loading, opinions, responses, sittings, totals
from reviewmart.streaming.feeds import start
from reviewmart.streaming.replay import DELIVERIES, replay


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review CSV files as they arrive and return each file's record counts by status."""
    landing_dir = restored_csv_folder(InputTables(spark, data_dir), "review_csv")
    location = scratch_path(spark, "intake")
    files_per_batch = min(
        max(1, Folder(spark, landing_dir).entry_count() // DELIVERIES),
        loading.FILES_PER_BATCH,
    )
    start(
        spark, loading.ingest_csv_files(spark, landing_dir, location, files_per_batch)
    ).awaitTermination()
    ledger_df = loading.read_ledger(TableStore(spark, location))
    return ledger_df.groupBy(archived_file_no("file").alias("file_no")).agg(
        bool_and("usable").alias("usable"),
        *(
            F.sum(column).alias(column)
            for column in ("data_records", *loading.RECORD_STATUSES)
        ),
        F.max("last_created").alias("last_created"),
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the review feed into an empty warehouse and return the keys of every stored review."""
    data = InputTables(spark, data_dir)
    location = scratch_path(spark, "warehouse")
    ensure_warehouse(data.raw_catalog, location)
    _replay_reviews(data, loading.load_feed, location)
    warehouse = Warehouse(spark, location)
    reviews = warehouse.describe(
        warehouse.read("fact_review"), game_id=["name AS game_name"]
    )
    playtime = warehouse.read("fact_playtime").selectExpr(
        "author_playtime_id AS review_id", "developer_id", "method_of_acquisition_id"
    )
    review_keys = reviews.select(
        "review_id", "author_id", "game_id", "language_id", "date_id", "game_name"
    )
    return review_keys.join(playtime, "review_id", "left")


def stream_language_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of positive and negative reviews per language, updated as reviews arrive."""
    return totals.language_sentiment(
        _replay_reviews(InputTables(spark, data_dir), totals.count_by_language)
    )


def stream_daily_game_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts per game and creation date, with past dates updated for late-arriving reviews."""
    return totals.daily_game_reviews(
        _replay_reviews(InputTables(spark, data_dir), totals.count_by_day_written)
    )


def stream_trending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reviewed games in each seven-day sliding window, by arrival date."""
    data = InputTables(spark, data_dir)
    return totals.trending_games(
        _replay_reviews(data, totals.count_by_day_received), data.entries
    )


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's reviews, starting a new session after a gap of more than 30 minutes."""
    return sittings.author_sittings(
        _replay_reviews(InputTables(spark, data_dir), sittings.track_sittings)
    )


def stream_opinion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event for each incoming edit that flips an author's recommendation of a game."""
    data = InputTables(spark, data_dir)
    location = scratch_path(spark, "opinions")
    opinions.seed_versions(data.raw_reviews, location)
    return _replay_reviews(data, opinions.detect_opinion_changes, location).read(
        opinions.OPINION_CHANGES
    )


def stream_catalog_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and count the reviews created in the week after each catalog change."""
    data = InputTables(spark, data_dir)
    location = scratch_path(spark, "responses")
    feeds = [
        (data.catalog_feed, CATALOG_FEED_FIELDS),
        (data.review_feed, REVIEW_FEED_FIELDS),
    ]
    replay(partial(responses.track_responses, location=location), feeds)
    return responses.change_responses(TableStore(spark, location))


def _replay_reviews(
    data: InputTables, job: Callable[..., DataStreamWriter], location: str | None = None
) -> TableStore:
    location = location or scratch_path(data.spark, "stream")
    replay(partial(job, location=location), [(data.review_feed, REVIEW_FEED_FIELDS)])
    return TableStore(data.spark, location)
