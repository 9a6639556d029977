"""Game history (SCD Type 2) and point-in-time lookups of game attributes for reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct

from reviewmart.functions.measures import game_name
from reviewmart.functions.times import ceil_epoch_second
from reviewmart.operators.cleaning import last_per_key
from reviewmart.operators.joins import lookup, materialize_if_large
from reviewmart.operators.ordered import with_preceding_aggregates
from reviewmart.operators.timelines import state_as_of
from reviewmart.operators.unions import union_all
from reviewmart.plans.load.cleaning import GAME_ATTRIBUTES, drop_incomplete_catalog_rows
from reviewmart.schemas import ROW_NO
from reviewmart.sources.scratch import materialize
from reviewmart.sources.store import TableStore

GAME_HISTORY = "game_history"

# Export entries have no timestamp, so this sentinel sorts them before any change.
_MIN_EPOCH_SECOND = -(2**62)


def _union_entries_and_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Union catalog entries with complete changes, adding the first whole ``second`` at which each is effective."""
    complete_changes = drop_incomplete_catalog_rows(changes).selectExpr(
        "appid AS app_id", *GAME_ATTRIBUTES, "changed_at", ROW_NO
    )
    effective_second = coalesce(ceil_epoch_second("changed_at"), lit(_MIN_EPOCH_SECOND))
    return union_all([entries, complete_changes]).withColumn("second", effective_second)


def build_game_versions(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each game's name and list attributes, with its validity period.

    For changes with the same timestamp, the last to arrive is kept. No-op changes do not create a
    version. ``valid_from`` is null for the export's entry and ``valid_to`` is null for the current version.
    """
    window_args = {
        "within": ["app_id"],
        "order": ["changed_at"],
        "blocks": [shiftright("second", 10)],
    }
    states = materialize(
        last_per_key(
            _union_entries_and_changes(entries, changes),
            ["app_id", "changed_at"],
            ROW_NO,
        )
    )
    attributes = struct(*GAME_ATTRIBUTES)
    state = struct("changed_at", attributes.alias("attributes"))
    states_with_previous = with_preceding_aggregates(
        states, **window_args, maxima={"previous": state}
    )
    version_starts = materialize(
        states_with_previous.filter(
            ~attributes.eqNullSafe(col("previous.attributes"))
        ).drop("previous")
    )
    versions = with_preceding_aggregates(
        version_starts, **window_args, sums={"earlier_versions": lit(1)}
    ).selectExpr(
        "app_id AS appid",
        "int(earlier_versions + 1) AS version_no",
        *GAME_ATTRIBUTES,
        "changed_at AS valid_from"
    )
    version_ends = versions.selectExpr(
        "appid", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(version_ends, ["appid", "version_no"], "left")


def store_game_history(
    entries: DataFrame, changes: DataFrame, location: str
) -> TableStore:
    """Write the result of :func:`build_game_versions`, overwriting any existing history."""
    store = TableStore(entries.sparkSession, location)
    store.replace(GAME_HISTORY, build_game_versions(entries, changes))
    store.commit()
    return store


def with_game_as_of(
    reviews: DataFrame, entries: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each clean review to its game's name and genres as of the review's creation time."""
    join_keys = ["app_id", "second"]
    review_times = materialize(
        reviews.selectExpr(ROW_NO, "app_id", "timestamp_created AS second")
    )
    states = _union_entries_and_changes(entries, changes).drop(
        "developers", "categories"
    )
    latest_per_second = last_per_key(states, join_keys, "changed_at", ROW_NO).drop(
        ROW_NO
    )
    games = materialize_if_large(
        state_as_of(review_times, latest_per_second, *join_keys)
    )
    enriched_reviews = lookup(
        review_times, games, join_keys, spread_by=ROW_NO, stored=True
    )
    return enriched_reviews.select(
        ROW_NO, "app_id", game_name().alias("name"), "genres", "changed_at"
    )
