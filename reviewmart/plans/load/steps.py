"""Queries that run individual load steps on a data folder, for tracing row-level lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from reviewmart.functions.measures import game_name
from reviewmart.operators import cleaning as operators
from reviewmart.operators.joins import lookup, materialize_if_large
from reviewmart.operators.sampling import sample_rows
from reviewmart.operators.unions import union_all
from reviewmart.plans.inputs import CSV_ARCHIVES, InputTables
from reviewmart.plans.load import cleaning
from reviewmart.plans.load.ingest import open_csv_export
from reviewmart.plans.load.queries import restored_csv_folder, build_scratch_warehouse
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.schemas import ROW_NO
from reviewmart.sources.csv_records import get_accepted_rows


def scan_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review CSV files from disk as typed, numbered rows."""
    return _scan(InputTables(spark, data_dir), "review_csv")


def scan_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog CSV files from disk as typed, numbered rows."""
    return _scan(InputTables(spark, data_dir), "catalog_csv")


def review_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and byte offset for each ``row_no`` in the review CSV files."""
    records = (
        InputTables(spark, data_dir)
        .csv_export("review_csv")
        .data_records(numbered=True)
    )
    return records.filter("places IS NOT NULL").selectExpr(
        ROW_NO, "file AS file_no", "byte_offset"
    )


def normalized_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column names of each CSV file."""
    data = InputTables(spark, data_dir)
    return union_all(
        data.csv_export(archive)
        .header_check()
        .select(
            lit(archive).alias("source"),
            col("file").alias("file_no"),
            posexplode("column_names").alias("position", "column_name"),
        )
        for archive in CSV_ARCHIVES
    )


def complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews after dropping incomplete rows, before deduplication."""
    return InputTables(spark, data_dir).complete_reviews


def unrepeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complete reviews, keeping the first occurrence and the export's original columns."""
    return operators.deduplicate_rows(InputTables(spark, data_dir).complete_reviews)


def edited_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each clean review was edited."""
    return _select_measures(spark, data_dir, "updated")


def recent_play_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of playtime logged in the last two weeks for each clean review."""
    return _select_measures(spark, data_dir, "playtime_percentage_change")


def post_review_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of playtime logged after each clean review."""
    return _select_measures(spark, data_dir, "percentage_played_after_review")


def review_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean review's creation time and its author's last-played time, in UTC."""
    return _select_measures(spark, data_dir, "timestamp_created", "author_last_played")


def review_game_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean review with the game name from its first catalog match, defaulting to ``Unknown``."""
    data = InputTables(spark, data_dir)
    reviews = data.reviews.select(ROW_NO, "app_id")
    game_names = data.entries.select("app_id", "name")
    enriched_reviews = lookup(
        reviews, materialize_if_large(game_names), ["app_id"], "left", spread_by=ROW_NO
    )
    return enriched_reviews.select(ROW_NO, "app_id", game_name().alias("name"))


def matched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean reviews that match a catalog entry and therefore produce a playtime fact."""
    data = InputTables(spark, data_dir)
    columns = [ROW_NO, "app_id", "author_steamid"]
    return cleaning.filter_matched_reviews(
        data.reviews.select(*columns), data.entries
    ).select(*columns)


def stored_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse, reopen it from its location and count ids and key violations per table."""
    return Warehouse(
        spark, build_scratch_warehouse(InputTables(spark, data_dir)).location
    ).key_audit()


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten rows from the raw review export."""
    return sample_rows(InputTables(spark, data_dir).raw_reviews, ROW_NO)


def _scan(data: InputTables, archive: str) -> DataFrame:
    export = open_csv_export(
        data.spark, restored_csv_folder(data, archive), CSV_ARCHIVES[archive]
    )
    return get_accepted_rows(export.judged_records(numbered=True))


def _select_measures(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return cleaning.with_measures(InputTables(spark, data_dir).reviews).select(
        ROW_NO, *columns
    )
