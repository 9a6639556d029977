"""Join the catalog and review feeds to count the reviews created in the week after each catalog change.

A stream-stream join would keep each game's rows in one state partition and compare every change with
every review of that game. Instead, both streams feed one query, and each micro-batch adds two deltas
to the stored result: new changes against all reviews, and new reviews against earlier changes. Both
are computed from cumulative counts, so change-review pairs are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from reviewmart.functions.digests import row_digest
from reviewmart.functions.times import SECONDS_PER_DAY, ceil_epoch_second
from reviewmart.operators.joins import lookup
from reviewmart.operators.membership import filter_matching_keys
from reviewmart.operators.merging import MergedTable
from reviewmart.operators.timelines import forward_window_sums
from reviewmart.operators.unions import union_all
from reviewmart.plans.load.cleaning import drop_incomplete_catalog_rows
from reviewmart.schemas import ROW_NO
from reviewmart.sources.scratch import materialize
from reviewmart.sources.store import Layout, TableStore
from reviewmart.streaming.feeds import (
    fingerprinted_reviews,
    deduplicate_stream,
    exactly_once_writer,
)

REVIEW_COUNTS = "review_counts"
CHANGES = "catalog_changes"
RESPONSES = MergedTable("change_responses", [ROW_NO, "appid", "changed_at"])

RESPONSE_SECONDS = 7 * SECONDS_PER_DAY

_COUNT_COLUMNS = ("reviews", "negative_reviews")
_CHANGE_COLUMNS = (ROW_NO, "appid", "changed_at", "second")
_WEEK_EXPR = f"floor(second / {RESPONSE_SECONDS})"
_WEEKLY_LAYOUT = Layout(sort_by=["week", "appid", "second"])


def track_responses(
    catalog_feed: DataFrame, review_feed: DataFrame, location: str
) -> DataStreamWriter:
    """Maintain review counts for the week after each catalog change, regardless of which feed arrives first."""
    changes = drop_incomplete_catalog_rows(catalog_feed).select(
        row_digest({ROW_NO: "bigint"}).alias("fingerprint"),
        ROW_NO,
        "appid",
        "changed_at",
        ceil_epoch_second("changed_at").alias("second"),
    )
    reviews = fingerprinted_reviews(review_feed).selectExpr(
        "fingerprint",
        ROW_NO,
        "app_id AS appid",
        "timestamp_created AS second",
        "recommended",
    )
    events = deduplicate_stream(
        union_all([changes, reviews]), ["appid", "changed_at", "second", "recommended"]
    )
    return exactly_once_writer(events, location, _add_batch)


def change_responses(store: TableStore) -> DataFrame:
    """Return each catalog change so far with the total and negative review counts for the following week."""
    return RESPONSES.read(store)


def _add_batch(store: TableStore, events: DataFrame) -> None:
    by_second = events.filter("changed_at IS NULL").groupBy("appid", "second")
    batch_counts = by_second.agg(
        count("*").alias("reviews"),
        count_if(~col("recommended")).alias("negative_reviews"),
    )
    new_counts = store.append(
        REVIEW_COUNTS, batch_counts.withColumn("week", expr(_WEEK_EXPR)), _WEEKLY_LAYOUT
    )
    new_changes = events.filter("changed_at IS NOT NULL").select(*_CHANGE_COLUMNS)

    all_counts = (
        _filter_to_nearby_weeks(store.read(REVIEW_COUNTS), new_changes)
        .groupBy("appid", "second")
        .sum(*_COUNT_COLUMNS)
    )
    change_dfs = [new_changes.withColumn("is_new", lit(True))]
    count_dfs = [
        all_counts.toDF("appid", "second", *_COUNT_COLUMNS).withColumn(
            "is_new", lit(True)
        )
    ]
    if CHANGES in store:
        change_dfs.append(
            _filter_to_nearby_weeks(store.read(CHANGES), new_counts).withColumn(
                "is_new", lit(False)
            )
        )
        count_dfs.append(new_counts.withColumn("is_new", lit(False)))

    changes = materialize(union_all(change_dfs))
    keys = ["appid", "is_new"]
    window_sums = forward_window_sums(
        changes, union_all(count_dfs), keys, "second", _COUNT_COLUMNS, RESPONSE_SECONDS
    )
    deltas = lookup(
        changes, window_sums, [*keys, "second"], spread_by=ROW_NO, stored=True
    ).filter("is_new OR reviews > 0")
    RESPONSES.merge(store, deltas.select(*RESPONSES.keys, *_COUNT_COLUMNS))
    store.append(
        CHANGES, new_changes.withColumn("week", expr(_WEEK_EXPR)), _WEEKLY_LAYOUT
    )


def _filter_to_nearby_weeks(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored rows that have an incoming row for the same game in the same or an adjacent week."""
    weeks = batch_df.selectExpr(
        "appid", f"explode(sequence({_WEEK_EXPR} - 1, {_WEEK_EXPR} + 1)) AS week"
    ).distinct()
    return filter_matching_keys(stored_df, weeks, ["week", "appid"]).drop("week")
