"""The two fact tables, built by replacing the reviews' natural keys with dimension surrogate keys.

``reviews`` is the stored output of :func:`~reviewmart.plans.load.cleaning.with_measures`, and ``dimensions``
maps table names to dimensions that contain its keys. An existing ``author_id`` column is reused, so a load
that builds both fact tables needs to join the author dimension only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewmart.functions.lists import first_item
from reviewmart.operators.joins import lookup, join_lookup_tables
from reviewmart.plans.load.dimensions import ACQUISITION_FLAGS, LIST_COLUMNS
from reviewmart.schemas import ROW_NO, WAREHOUSE_TABLES
from reviewmart.sources.scratch import materialize

REVIEW_FACT_INPUTS = (
    ROW_NO,
    "steam_id",
    "app_id",
    "language",
    "timestamp_created",
    "votes_helpful",
    "votes_funny",
    "updated",
    "recommended",
)

_AUTHOR_MEASURES = (
    "playtime_forever",
    "playtime_last_two_weeks",
    "playtime_at_review",
    "last_played",
    "num_games_owned",
    "num_reviews",
)


def _prepare_dimension_lookup(
    dimension: DataFrame, foreign_key: str, **natural_key: str
) -> tuple[DataFrame, list[str]]:
    """Return a dimension's lookup table and join keys. ``natural_key`` maps fact columns to dimension columns."""
    key_exprs = [
        f"{dim_column} AS {fact_column}"
        for fact_column, dim_column in natural_key.items()
    ]
    return dimension.selectExpr(f"id AS {foreign_key}", *key_exprs), list(natural_key)


def with_author_ids(
    reviews: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``author_id``, the only foreign key to a large dimension that both fact tables share."""
    return lookup(
        reviews,
        *_prepare_author_lookup(reviews, dimensions)[0],
        spread_by=ROW_NO,
        stored=True,
    )


def _prepare_author_lookup(
    reviews: DataFrame, dimensions: Mapping[str, DataFrame]
) -> list[tuple[DataFrame, list[str]]]:
    return (
        []
        if "author_id" in reviews.columns
        else [
            _prepare_dimension_lookup(
                dimensions["dim_author"], "author_id", steam_id="steam_id"
            )
        ]
    )


def build_review_facts(
    reviews: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one fact row per review, with its vote counts and recommendation flag.

    ``review_id`` is ``row_no + 1``, so dropped rows leave gaps. The creation ``year`` and ``month`` are
    appended after the fact columns for use in the storage layout.
    """
    lookups = [
        _prepare_dimension_lookup(
            dimensions["dim_language"], "language_id", language="name"
        ),
        _prepare_dimension_lookup(dimensions["dim_game"], "game_id", app_id="steam_id"),
        *_prepare_author_lookup(reviews, dimensions),
        _prepare_dimension_lookup(
            dimensions["dim_date"], "date_id", timestamp_created="date"
        ),
    ]
    resolved = join_lookup_tables(
        reviews, lookups, spread_by=ROW_NO, stored=True
    ).withColumn("review_id", col(ROW_NO) + 1)
    calendar_exprs = [
        "year(timestamp_created) AS year",
        "month(timestamp_created) AS month",
    ]
    return resolved.selectExpr(*WAREHOUSE_TABLES["fact_review"], *calendar_exprs)


def build_playtime_facts(
    reviews: DataFrame, catalog_entries: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one playtime fact row per review whose game is in the catalog, with the same id as its review fact."""
    renames = {f"author_{name}": name for name in _AUTHOR_MEASURES} | {
        "written_during_early_access": "early_access"
    }
    acquisition_key = {flag: flag for flag in ACQUISITION_FLAGS}
    lookups = [
        (materialize(_resolve_game_keys(catalog_entries, dimensions)), ["app_id"]),
        _prepare_dimension_lookup(
            dimensions["dim_acquisition"], "method_of_acquisition_id", **acquisition_key
        ),
        *_prepare_author_lookup(reviews, dimensions),
    ]
    resolved = join_lookup_tables(
        reviews.withColumnsRenamed(renames), lookups, spread_by=ROW_NO, stored=True
    )
    return resolved.withColumn("author_playtime_id", col(ROW_NO) + 1).selectExpr(
        *WAREHOUSE_TABLES["fact_playtime"]
    )


def _resolve_game_keys(
    catalog_entries: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve the four game-level foreign keys once per game, using only the first item of each list column."""
    first_items = catalog_entries.select(
        "app_id",
        *(
            first_item(column).alias(dim_name)
            for dim_name, column in LIST_COLUMNS.items()
        ),
    )
    lookups = [
        _prepare_dimension_lookup(dimensions["dim_game"], "game_id", app_id="steam_id")
    ]
    lookups += [
        _prepare_dimension_lookup(
            dimensions[f"dim_{dim_name}"], f"{dim_name}_id", **{dim_name: "name"}
        )
        for dim_name in LIST_COLUMNS
    ]
    return join_lookup_tables(
        first_items, lookups, spread_by="app_id", stored=True
    ).drop(*LIST_COLUMNS)
