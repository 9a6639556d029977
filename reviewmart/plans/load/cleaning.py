"""Cleaning and deduplication rules for reviews and the game catalog.

A row is dropped if it has a missing value in any column, even one that the warehouse does not store, or if it
is an exact duplicate of an earlier row. Inputs may have columns beyond the declared schema; both checks
include them.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewmart.functions.digests import row_digest, text_digest
from reviewmart.functions.measures import (
    post_review_playtime_percent,
    recent_playtime_percent,
    was_edited,
)
from reviewmart.functions.times import precise_utc_timestamp, utc_timestamp
from reviewmart.operators.cleaning import (
    drop_incomplete,
    deduplicate_rows,
    first_per_key,
    normalize_columns,
)
from reviewmart.operators.joins import fits_broadcast, lookup, materialize_if_large
from reviewmart.schemas import (
    CATALOG_FIELDS,
    REVIEW_FIELDS,
    ROW_NO,
    Fields,
    require_columns,
)

GAME_ATTRIBUTES = ("name", "developers", "categories", "genres")

# Ingestion metadata columns, which are not part of a review's content.
DELIVERY_COLUMNS = (ROW_NO, "received_at")


def _conform(
    raw_df: DataFrame,
    fields: Fields,
    optional_columns: Collection[str],
    dataset_name: str,
) -> DataFrame:
    df = normalize_columns(raw_df)
    schema = {ROW_NO: "bigint", **fields}
    require_columns(df, set(schema) - set(optional_columns), dataset_name)
    casts = {
        name: col(name).cast(schema[name])
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def conform_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Normalise review column names and cast to the declared types. Raises if a required column is missing."""
    return _conform(
        raw_reviews, REVIEW_FIELDS, ("review_text", "comment_count"), "the reviews"
    )


def conform_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Normalise catalog column names and cast to the declared types. Raises if a required column is missing."""
    return _conform(
        raw_catalog, CATALOG_FIELDS, ("price", "about_the_game"), "the catalog"
    )


def hash_text_columns(df: DataFrame, keeping: Collection[str]) -> DataFrame:
    """Replace each string column not in ``keeping`` with a ``<name>_digest`` hash for equality comparisons."""
    text_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keeping
    ]
    return df.withColumns(
        {f"{name}_digest": text_digest(name) for name in text_columns}
    ).drop(*text_columns)


def complete_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return reviews with no missing values. Sufficient for jobs that are unaffected by duplicates."""
    return drop_incomplete(conform_reviews(raw_reviews))


def clean_reviews(
    raw_reviews: DataFrame, keep_text: bool = False, ranges_of: Sequence[str] = ()
) -> DataFrame:
    """Drop incomplete reviews and deduplicate the rest, keeping the lowest ``row_no``.

    Free text makes up most of an export and few jobs read it, so unless ``keep_text`` is set only
    its digest is shuffled.

    :param ranges_of: columns to range-partition by in that shuffle, unless the data is small enough to broadcast.
        A job that writes the rows in this order then needs no second shuffle.
    """
    reviews = complete_reviews(raw_reviews)
    if keep_text:
        require_columns(reviews, REVIEW_FIELDS, "the reviews")
    else:
        reviews = hash_text_columns(reviews, keeping=["language"])
    if ranges_of and not fits_broadcast(reviews):
        reviews = reviews.repartitionByRange(*ranges_of)
    return deduplicate_rows(reviews, ignoring=["received_at"])


def with_fingerprint(reviews: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a content hash used to deduplicate complete reviews across batches."""
    content_fields = {
        name: dtype for name, dtype in reviews.dtypes if name not in DELIVERY_COLUMNS
    }
    return reviews.withColumn("fingerprint", row_digest(content_fields))


def with_measures(reviews: DataFrame) -> DataFrame:
    """Derive the warehouse columns of cleaned reviews: UTC timestamps, the edited flag and two playtime percentages."""
    derived_columns = {
        "timestamp_created": utc_timestamp("timestamp_created"),
        "timestamp_updated": was_edited(),
        "author_last_played": precise_utc_timestamp("author_last_played"),
        "playtime_percentage_change": recent_playtime_percent(),
        "percentage_played_after_review": post_review_playtime_percent(),
    }
    renames = {"timestamp_updated": "updated", "author_steamid": "steam_id"}
    return (
        reviews.withColumns(derived_columns)
        .withColumnsRenamed(renames)
        .drop("weighted_vote_score")
    )


def drop_incomplete_catalog_rows(raw_catalog: DataFrame) -> DataFrame:
    """Return the catalog rows, or catalog change records, that have no missing values."""
    return drop_incomplete(conform_catalog(raw_catalog))


def clean_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate catalog rows, and select the columns that the warehouse stores."""
    deduplicated = deduplicate_rows(
        hash_text_columns(
            drop_incomplete_catalog_rows(raw_catalog), keeping=GAME_ATTRIBUTES
        )
    )
    return deduplicated.select(
        ROW_NO, "appid", "name", "categories", "developers", "genres"
    )


def build_catalog_entries(raw_catalog: DataFrame) -> DataFrame:
    """Return the first complete catalog row for each ``app_id``."""
    complete_rows = drop_incomplete_catalog_rows(raw_catalog).selectExpr(
        ROW_NO, "appid AS app_id", *GAME_ATTRIBUTES
    )
    return first_per_key(complete_rows, ["app_id"], ROW_NO).drop(ROW_NO)


def filter_matched_reviews(reviews: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Return the reviews whose game has a catalog entry. Only these get a playtime fact row."""
    return lookup(
        reviews,
        materialize_if_large(catalog_entries.select("app_id")),
        ["app_id"],
        "left_semi",
        spread_by=ROW_NO,
    )
