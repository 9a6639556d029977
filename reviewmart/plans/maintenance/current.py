"""Stored tables that hold only the current version of each review and each game.

``outcome`` records a row's status relative to the initial export: ``kept`` if unchanged, or
``updated`` or ``inserted`` by a later batch. The version selected for each key depends only on
the row values, so merging a batch is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, bool_or, col, expr, lit, max_by, when

from reviewmart.operators.cleaning import first_per_key, last_per_key
from reviewmart.operators.merging import MergedTable
from reviewmart.plans.load.cleaning import (
    drop_incomplete_catalog_rows,
    complete_reviews,
)
from reviewmart.schemas import ROW_NO
from reviewmart.sources.store import TableStore

REVIEW_KEY = ("author_steamid", "app_id")


def _latest_value_by(precedence: str) -> Callable[[str], Column]:
    """Return an aggregator that takes each column from the top-ranked row, marked updated if it supersedes an export row."""

    def merge_column(name: str) -> Column:
        latest_value = max_by(name, expr(f"struct({precedence})"))
        if name != "outcome":
            return latest_value
        return when(
            (latest_value != "kept") & bool_or(col(name) != "inserted"), "updated"
        ).otherwise(latest_value)

    return merge_column


CURRENT_REVIEWS = MergedTable(
    "current_review",
    REVIEW_KEY,
    _latest_value_by(f"timestamp_updated, outcome = 'kept', ~{ROW_NO}"),
)
CURRENT_GAMES = MergedTable(
    "current_game", ["appid"], _latest_value_by(f"changed_at, {ROW_NO}")
)


def get_latest_versions(reviews: DataFrame) -> DataFrame:
    """Return the most recently updated row per author and game, breaking ties by lowest ``row_no``."""
    return last_per_key(reviews, REVIEW_KEY, "timestamp_updated", bitwise_not(ROW_NO))


def store_current_reviews(raw_reviews: DataFrame, location: str) -> TableStore:
    """Initialize the current reviews table from an export."""
    return _start(
        CURRENT_REVIEWS, get_latest_versions(complete_reviews(raw_reviews)), location
    )


def upsert_reviews(delivery: DataFrame, location: str) -> TableStore:
    """Upsert a batch of reviews. Edits may arrive out of order; on a tie the export's version is kept."""
    return _upsert(
        CURRENT_REVIEWS,
        get_latest_versions(complete_reviews(delivery).drop("received_at")),
        location,
    )


def store_current_games(raw_catalog: DataFrame, location: str) -> TableStore:
    """Initialize the current games table from the first complete row of each game in an export."""
    entries = first_per_key(
        drop_incomplete_catalog_rows(raw_catalog), ["appid"], ROW_NO
    )
    return _start(
        CURRENT_GAMES,
        entries.withColumn("changed_at", lit(None).cast("timestamp_ntz")),
        location,
    )


def upsert_games(changes: DataFrame, location: str) -> TableStore:
    """Upsert catalog changes, keeping the latest by ``changed_at`` and breaking ties by latest arrival."""
    return _upsert(
        CURRENT_GAMES,
        last_per_key(
            drop_incomplete_catalog_rows(changes), ["appid"], "changed_at", ROW_NO
        ),
        location,
    )


def _start(table: MergedTable, df: DataFrame, location: str) -> TableStore:
    store = TableStore(df.sparkSession, location)
    table.replace(store, df.withColumn("outcome", lit("kept")))
    store.commit()
    return store


def _upsert(table: MergedTable, changes: DataFrame, location: str) -> TableStore:
    store = TableStore(changes.sparkSession, location)
    table.merge(store, changes.withColumn("outcome", lit("inserted")))
    store.commit()
    return store
