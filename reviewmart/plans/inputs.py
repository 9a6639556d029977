"""Readers for the six Parquet input tables in a data directory, each stored as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reviewmart.plans.load import cleaning
from reviewmart.schemas import CATALOG_FIELDS, REVIEW_FIELDS
from reviewmart.sources.csv_records import CsvExport

# Maps each table of archived CSV records to the fields required in its files.
CSV_ARCHIVES = {"review_csv": REVIEW_FIELDS, "catalog_csv": CATALOG_FIELDS}


class InputTables:
    """The raw and cleaned tables of a data directory, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{table_name}.parquet")

    @cached_property
    def raw_reviews(self) -> DataFrame:
        """The review export, typed but not cleaned."""
        return self._read("game_reviews")

    @cached_property
    def raw_catalog(self) -> DataFrame:
        """The catalog export, typed but not cleaned."""
        return self._read("game_catalog")

    @cached_property
    def review_feed(self) -> DataFrame:
        """Incremental reviews received after the export; ``row_no`` is the arrival order."""
        return self._read("review_feed")

    @cached_property
    def catalog_feed(self) -> DataFrame:
        """Catalog updates received after the export; ``row_no`` is the arrival order."""
        return self._read("catalog_feed")

    @cached_property
    def reviews(self) -> DataFrame:
        """Cleaned reviews from the export, without the review text."""
        return cleaning.clean_reviews(self.raw_reviews)

    @cached_property
    def complete_reviews(self) -> DataFrame:
        """Complete reviews from the export, including duplicates."""
        return cleaning.complete_reviews(self.raw_reviews)

    @cached_property
    def entries(self) -> DataFrame:
        """One catalog entry per game."""
        return cleaning.build_catalog_entries(self.raw_catalog)

    def csv_export(self, archive_name: str) -> CsvExport:
        """Return the CSV export stored in one of the :data:`CSV_ARCHIVES` tables."""
        return CsvExport(
            self._read(archive_name).withColumnRenamed("file_no", "file"),
            CSV_ARCHIVES[archive_name],
        )
