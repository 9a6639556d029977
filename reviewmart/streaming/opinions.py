"""Emit change events for review edits that flip an author's recommendation of a game."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, expr, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from reviewmart.operators.joins import lookup, materialize_if_large
from reviewmart.operators.merging import MergedTable
from reviewmart.operators.ordered import quantile_blocks, with_preceding_aggregates
from reviewmart.plans.load.cleaning import complete_reviews
from reviewmart.plans.maintenance.current import REVIEW_KEY, get_latest_versions
from reviewmart.schemas import ROW_NO
from reviewmart.sources.scratch import materialize
from reviewmart.sources.store import Layout, TableStore
from reviewmart.streaming.feeds import exactly_once_writer

# The current version of each review. Only strictly newer versions are upserted, so there are no ties.
VERSIONS = MergedTable(
    "review_versions",
    REVIEW_KEY,
    lambda name: max_by(name, "timestamp_updated"),
    Layout(sort_by=REVIEW_KEY),
)
OPINION_CHANGES = "opinion_changes"

_VERSION_COLUMNS = (ROW_NO, *REVIEW_KEY, "recommended", "timestamp_updated")


def seed_versions(raw_reviews: DataFrame, location: str) -> None:
    """Initialize the versions table from an export, unless the table already exists."""
    store = TableStore(raw_reviews.sparkSession, location)
    if not VERSIONS.is_in(store):
        VERSIONS.replace(
            store,
            get_latest_versions(
                complete_reviews(raw_reviews).select(*_VERSION_COLUMNS)
            ),
        )
        store.commit()


def detect_opinion_changes(feed: DataFrame, location: str) -> DataStreamWriter:
    """Append an event for each incoming edit that is newer than the current version and flips ``recommended``."""

    def update_store(store: TableStore, batch_df: DataFrame) -> None:
        newer_versions = materialize(_find_newer_versions(batch_df, store))
        VERSIONS.merge(
            store, get_latest_versions(newer_versions.select(*_VERSION_COLUMNS))
        )
        opinion_changes = newer_versions.filter("recommended != previous_recommended")
        store.append(
            OPINION_CHANGES,
            opinion_changes.select(*_VERSION_COLUMNS, "previous_updated"),
        )

    return exactly_once_writer(
        complete_reviews(feed).select(*_VERSION_COLUMNS), location, update_store
    )


def _find_newer_versions(batch_df: DataFrame, store: TableStore) -> DataFrame:
    """Return the incoming rows that become current when applied in order, each with the version it supersedes."""
    # On a timestamp tie the first version to arrive stays current; a stored version precedes all incoming ones.
    version_struct = struct("timestamp_updated", bitwise_not(ROW_NO), "recommended")
    blocks = quantile_blocks(batch_df, ROW_NO)
    df = with_preceding_aggregates(
        batch_df.distinct(),
        within=REVIEW_KEY,
        order=[ROW_NO],
        blocks=blocks,
        maxima={"previous": version_struct},
    )
    if VERSIONS.is_in(store):
        current_df = VERSIONS.read_matching(
            store, batch_df.select(*REVIEW_KEY).distinct()
        )
        stored_versions = current_df.select(*REVIEW_KEY, version_struct.alias("stored"))
        latest_sql = "IF(stored IS NULL OR previous.timestamp_updated > stored.timestamp_updated, previous, stored)"
        df = lookup(
            df,
            materialize_if_large(stored_versions),
            REVIEW_KEY,
            "left",
            spread_by=ROW_NO,
        )
        df = df.withColumn("previous", expr(latest_sql))
    return df.filter(
        "previous IS NULL OR timestamp_updated > previous.timestamp_updated"
    ).selectExpr(
        *_VERSION_COLUMNS,
        "previous.timestamp_updated AS previous_updated",
        "previous.recommended AS previous_recommended",
    )
