"""Sessionize each author's incoming reviews to detect bulk reviewing.

Time is bucketed into slots the length of the session gap, so reviews in one slot always share a session.
Each micro-batch appends partial aggregates per author and slot, which can be merged in any order: a late
review that bridges two sessions only updates its slot. Sessions are then built from runs of adjacent slots.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag
from pyspark.sql.streaming import DataStreamWriter

from reviewmart.functions.times import utc_timestamp
from reviewmart.sources.store import TableStore
from reviewmart.streaming.feeds import (
    fingerprinted_reviews,
    deduplicate_stream,
    exactly_once_writer,
)

AUTHOR_SLOTS = "author_slots"

SESSION_GAP_SECONDS = 1800


def track_sittings(feed: DataFrame, location: str) -> DataStreamWriter:
    """Record the first and last review timestamps and the review counts per author and time slot."""

    def update_store(store: TableStore, batch_df: DataFrame) -> None:
        review_spans = batch_df.selectExpr(
            "author_steamid",
            f"timestamp_created DIV {SESSION_GAP_SECONDS} AS slot",
            "timestamp_created AS first_second",
            "timestamp_created AS last_second",
            "1 AS reviews",
            "int(NOT recommended) AS negative_reviews",
        )
        store.append(AUTHOR_SLOTS, _merge_spans(review_spans, "author_steamid", "slot"))

    columns = ["author_steamid", "timestamp_created", "recommended"]
    return exactly_once_writer(
        deduplicate_stream(fingerprinted_reviews(feed), columns), location, update_store
    )


def author_sittings(store: TableStore) -> DataFrame:
    """Return all sessions, including open ones. Window partitions are bounded at 48 slots per author per day."""
    author_window = Window.partitionBy("author_steamid").orderBy("slot")
    is_new_session = (
        col("first_second") - lag("last_second").over(author_window)
        > SESSION_GAP_SECONDS
    )
    sessionized_df = (
        _merge_spans(store.read(AUTHOR_SLOTS), "author_steamid", "slot")
        .withColumn("after_pause", is_new_session)
        .withColumn("sitting", count_if("after_pause").over(author_window))
    )
    return _merge_spans(sessionized_df, "author_steamid", "sitting").select(
        "author_steamid",
        utc_timestamp("first_second").alias("session_start"),
        utc_timestamp("last_second").alias("session_end"),
        "reviews",
        "negative_reviews",
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        F.sum("reviews").alias("reviews"),
        F.sum("negative_reviews").alias("negative_reviews"),
    )
