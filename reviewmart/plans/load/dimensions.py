"""Members of the eight dimensions, as input to :func:`~reviewmart.operators.keys.assign_surrogate_keys`.

``reviews`` is the output of :func:`~reviewmart.plans.load.cleaning.with_measures`. It is deduplicated in
:func:`get_first_game_reviews` before the catalog join, so popular games do not skew the join.
``mentions`` is the output of that function.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from reviewmart.functions.lists import items
from reviewmart.functions.measures import game_name
from reviewmart.functions.times import ceil_epoch_second
from reviewmart.operators.cleaning import first_per_key
from reviewmart.operators.keys import POSITION, DimensionMembers, first_occurrences
from reviewmart.schemas import ROW_NO
from reviewmart.sources.scratch import materialize

ACQUISITION_FLAGS = ("steam_purchase", "received_for_free", "early_access")

# Maps each dimension populated from the catalog to its source list column.
LIST_COLUMNS = {"developer": "developers", "category": "categories", "genre": "genres"}


def languages(reviews: DataFrame) -> DimensionMembers:
    """Return one member per language, spelled exactly as in the reviews."""
    return _members_from_column(reviews, "language", "name")


def dates(reviews: DataFrame) -> DimensionMembers:
    """Return one member per creation timestamp, with calendar fields and the epoch ``second`` as its lookup key."""
    timestamps = _members_from_column(reviews, "timestamp_created", "date").rows
    date_rows = timestamps.selectExpr(
        "*", "year(date) AS year", "month(date) AS month", "day(date) AS day"
    )
    return DimensionMembers(
        date_rows.withColumn("second", ceil_epoch_second("date")), ["second"]
    )


def authors(reviews: DataFrame) -> DimensionMembers:
    """Return one member per author."""
    return _members_from_column(reviews, "steam_id", "steam_id")


def game_id_members(reviews: DataFrame) -> DimensionMembers:
    """Return one member per reviewed game. Here ``steam_id`` is the game's ``app_id``."""
    return _members_from_column(reviews, "app_id", "steam_id")


def get_first_game_reviews(reviews: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Return the first review per game and combination of acquisition flags, left-joined to the catalog."""
    renamed_reviews = reviews.withColumnRenamed(
        "written_during_early_access", "early_access"
    )
    return first_occurrences(renamed_reviews, "app_id", *ACQUISITION_FLAGS).join(
        catalog_entries, "app_id", "left"
    )


def games(mentions: DataFrame) -> DimensionMembers:
    """Return one member per reviewed game, with its catalog name or ``Unknown`` if it has no entry."""
    named_games = mentions.select(
        ROW_NO, col("app_id").alias("steam_id"), game_name().alias("name")
    )
    return DimensionMembers(
        first_occurrences(named_games, "steam_id", "name"), ["steam_id"]
    )


def acquisitions(mentions: DataFrame) -> DimensionMembers:
    """Return one member per combination of acquisition flags among reviews of games in the catalog."""
    return DimensionMembers(
        first_occurrences(mentions.filter("name IS NOT NULL"), *ACQUISITION_FLAGS),
        ACQUISITION_FLAGS,
    )


def list_items(mentions: DataFrame, column: str) -> DimensionMembers:
    """Return one member per distinct item in the list ``column`` of reviewed games: developers, categories or genres.

    Items are ordered by their game's first review, then by their position in the list.
    """
    exploded = mentions.select(
        ROW_NO, posexplode(items(column)).alias(POSITION, "name")
    )
    return DimensionMembers(
        first_per_key(exploded, ["name"], ROW_NO, POSITION), ["name"]
    )


def catalog_dependent_members(mentions: DataFrame) -> dict[str, DimensionMembers]:
    """Return the members of the four dimensions that require a catalog match, keyed by table name."""
    list_members = {
        f"dim_{dim_name}": list_items(mentions, column)
        for dim_name, column in LIST_COLUMNS.items()
    }
    return {**list_members, "dim_acquisition": acquisitions(mentions)}


def all_dimension_members(
    reviews: DataFrame, catalog_entries: DataFrame
) -> dict[str, DimensionMembers]:
    """Return the members of all eight dimensions, keyed by table name."""
    mentions = materialize(get_first_game_reviews(reviews, catalog_entries))
    return {
        "dim_language": languages(reviews),
        "dim_date": dates(reviews),
        "dim_author": authors(reviews),
        "dim_game": games(mentions),
        **catalog_dependent_members(mentions),
    }


def _members_from_column(
    reviews: DataFrame, column: str, natural_key: str
) -> DimensionMembers:
    return DimensionMembers(
        first_occurrences(reviews, column).withColumnRenamed(column, natural_key),
        [natural_key],
    )
