"""Input and warehouse schemas, as mappings from column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Fields = Mapping[str, str]

ROW_NO = "row_no"

REVIEW_FIELDS: Fields = {
    "app_id": "bigint",
    "language": "string",
    "review_text": "string",
    "timestamp_created": "bigint",
    "timestamp_updated": "bigint",
    "recommended": "boolean",
    "votes_helpful": "bigint",
    "votes_funny": "bigint",
    "weighted_vote_score": "double",
    "comment_count": "bigint",
    "steam_purchase": "boolean",
    "received_for_free": "boolean",
    "written_during_early_access": "boolean",
    "author_steamid": "bigint",
    "author_num_games_owned": "bigint",
    "author_num_reviews": "bigint",
    "author_playtime_forever": "double",
    "author_playtime_last_two_weeks": "double",
    "author_playtime_at_review": "double",
    "author_last_played": "double",
}

CATALOG_FIELDS: Fields = {
    "appid": "bigint",
    "name": "string",
    "developers": "string",
    "categories": "string",
    "genres": "string",
    "price": "double",
    "about_the_game": "string",
}

REVIEW_FEED_FIELDS: Fields = {
    ROW_NO: "bigint",
    "received_at": "timestamp_ntz",
    **REVIEW_FIELDS,
}
CATALOG_FEED_FIELDS: Fields = {
    ROW_NO: "bigint",
    "changed_at": "timestamp_ntz",
    **CATALOG_FIELDS,
}

_NAMED_MEMBER: Fields = {"id": "bigint", "name": "string"}

# The first column of every table is its primary key.
WAREHOUSE_TABLES: Mapping[str, Fields] = {
    "fact_review": {
        "review_id": "bigint",
        "author_id": "bigint",
        "game_id": "bigint",
        "language_id": "bigint",
        "date_id": "bigint",
        "steam_id": "bigint",
        "votes_helpful": "bigint",
        "votes_funny": "bigint",
        "updated": "boolean",
        "recommended": "boolean",
    },
    "fact_playtime": {
        "author_playtime_id": "bigint",
        "author_id": "bigint",
        "game_id": "bigint",
        "developer_id": "bigint",
        "category_id": "bigint",
        "genre_id": "bigint",
        "method_of_acquisition_id": "bigint",
        "playtime_forever": "double",
        "playtime_last_two_weeks": "double",
        "playtime_at_review": "double",
        "last_played": "timestamp_ntz",
        "num_games_owned": "bigint",
        "num_reviews": "bigint",
        "playtime_percentage_change": "double",
        "percentage_played_after_review": "double",
    },
    "dim_language": _NAMED_MEMBER,
    "dim_date": {
        "id": "bigint",
        "date": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "day": "int",
    },
    "dim_game": {"id": "bigint", "steam_id": "bigint", "name": "string"},
    "dim_author": {"id": "bigint", "steam_id": "bigint"},
    "dim_developer": _NAMED_MEMBER,
    "dim_category": _NAMED_MEMBER,
    "dim_genre": _NAMED_MEMBER,
    "dim_acquisition": {
        "id": "bigint",
        "steam_purchase": "boolean",
        "received_for_free": "boolean",
        "early_access": "boolean",
    },
}

# For each fact table, map its foreign key columns to the tables they reference.
FOREIGN_KEYS: Mapping[str, Mapping[str, str]] = {
    "fact_review": {
        "author_id": "dim_author",
        "game_id": "dim_game",
        "language_id": "dim_language",
        "date_id": "dim_date",
    },
    "fact_playtime": {
        "author_playtime_id": "fact_review",
        "author_id": "dim_author",
        "game_id": "dim_game",
        "developer_id": "dim_developer",
        "category_id": "dim_category",
        "genre_id": "dim_genre",
        "method_of_acquisition_id": "dim_acquisition",
    },
}

UNKNOWN_GAME = "Unknown"


class SchemaError(ValueError):
    """Raised when an input does not have the columns a job requires."""


def to_ddl(fields: Fields) -> str:
    """Convert the fields to a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def id_column(table: str) -> str:
    """Return the primary key column of a warehouse table."""
    return next(iter(WAREHOUSE_TABLES[table]))


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any of the given columns."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaError(
            f"required columns are missing from {source_name}: {', '.join(missing)}"
        )
