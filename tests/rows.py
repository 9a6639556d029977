"""Builders for test input rows. All games, authors and texts are synthetic."""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reviewmart.schemas import (
    CATALOG_FEED_FIELDS,
    CATALOG_FIELDS,
    REVIEW_FEED_FIELDS,
    REVIEW_FIELDS,
)

NEW_YEAR_2020 = 1_577_836_800
DAY = 86_400

_RECORD_FIELDS = {"file_no": "bigint", "byte_offset": "bigint", "raw_text": "string"}

TABLE_FIELDS = {
    "game_reviews": {"row_no": "bigint", **REVIEW_FIELDS},
    "game_catalog": {"row_no": "bigint", **CATALOG_FIELDS},
    "review_feed": REVIEW_FEED_FIELDS,
    "catalog_feed": CATALOG_FEED_FIELDS,
    "review_csv": _RECORD_FIELDS,
    "catalog_csv": _RECORD_FIELDS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def moment(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def review(row_no: int, **changes) -> dict:
    """Build a complete review row for the export or feed, unedited by default. ``changes`` overrides the defaults."""
    created = changes.get("timestamp_created") or NEW_YEAR_2020
    defaults = {
        "row_no": row_no,
        "received_at": moment(created + 60),
        "app_id": 10,
        "language": "english",
        "review_text": "good fun",
        "timestamp_created": created,
        "timestamp_updated": created,
        "recommended": True,
        "votes_helpful": 0,
        "votes_funny": 0,
        "weighted_vote_score": 0.5,
        "comment_count": 0,
        "steam_purchase": True,
        "received_for_free": False,
        "written_during_early_access": False,
        "author_steamid": 101,
        "author_num_games_owned": 1,
        "author_num_reviews": 1,
        "author_playtime_forever": 100.0,
        "author_playtime_last_two_weeks": 10.0,
        "author_playtime_at_review": 50.0,
        "author_last_played": float(NEW_YEAR_2020),
    }
    return defaults | changes


def make_game(row_no: int, appid: int | None = 10, **changes) -> dict:
    """Build a complete catalog row for the export or feed. ``changes`` overrides the defaults."""
    defaults = {
        "row_no": row_no,
        "changed_at": moment(NEW_YEAR_2020),
        "appid": appid,
        "name": "Alpha",
        "developers": "North",
        "categories": "Solo",
        "genres": "Indie",
        "price": 9.99,
        "about_the_game": "a game",
    }
    return defaults | changes


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with the schema of the given input table."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in TABLE_FIELDS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name: str, rows):
    """Build a DataFrame with the schema of the given input table."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in TABLE_FIELDS[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), schema)


def write_data_folder(data_dir, **tables) -> str:
    """Write all six input tables as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_FIELDS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(data_dir, f"{table_name}.parquet"),
        )
    return str(data_dir)


def csv_record(fields, quote_all: bool = False) -> str:
    """Serialize fields as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_records(columns, rows, header=None, quote_all: bool = False) -> list[str]:
    """Return a header and one CSV record per row for the given columns. The header defaults to the column names."""
    values = [[row[column] for column in columns] for row in rows]
    return [csv_record(fields, quote_all) for fields in [header or columns, *values]]


def make_archive_rows(file_no: int, records: list[str]) -> list[dict]:
    """Convert one file's records to CSV archive rows with byte offsets."""
    rows, offset = [], 0
    for record in records:
        rows.append({"file_no": file_no, "byte_offset": offset, "raw_text": record})
        offset += len(record.encode()) + 1
    return rows


def write_csv(path: Path, records: list[str], line_end: str = "\n") -> None:
    """Write records as a CSV file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(record + line_end for record in records).encode())
