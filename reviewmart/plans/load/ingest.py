"""Ingestion of CSV folders into staging tables and then into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reviewmart.operators.unions import union_all
from reviewmart.plans.load.build import build_warehouse
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.schemas import CATALOG_FIELDS, REVIEW_FIELDS, Fields
from reviewmart.session import run_concurrently
from reviewmart.sources.csv_files import read_records
from reviewmart.sources.csv_records import (
    CsvExport,
    get_accepted_rows,
    get_rejected_records,
)
from reviewmart.sources.scratch import materialize
from reviewmart.sources.store import Layout, TableStore

_TIMESTAMP_COLUMNS = ("timestamp_created", "author_last_played")


def open_csv_export(
    spark: SparkSession, paths: str | list[str], fields: Fields
) -> CsvExport:
    """Read the CSV files at or under ``paths`` in path order, materializing them so records are split only once."""
    return CsvExport(
        materialize(read_records(spark, paths)), fields, _TIMESTAMP_COLUMNS
    )


def stage_export(export: CsvExport, staging: TableStore, table: str) -> DataFrame:
    """Write an export's records to ``table`` in one pass and return the typed, numbered rows. The caller commits.

    Accepted rows go to the ``set_aside=false`` partition, and rejected records to ``set_aside=true``.
    """
    validated = export.judged_records(numbered=True).withColumn(
        "set_aside", col("reason").isNotNull()
    )
    return get_accepted_rows(
        staging.replace(table, validated, Layout("set_aside"))
        .filter("NOT set_aside")
        .drop("set_aside")
    )


def load_from_csv(
    spark: SparkSession,
    reviews_folder: str,
    catalog_folder: str,
    location: str,
    review_fields: Fields = REVIEW_FIELDS,
    catalog_fields: Fields = CATALOG_FIELDS,
    like_first_file: bool = False,
) -> Warehouse:
    """Run a full load: read both sets of CSV files, clean them and write the star schema to ``location``.

    Files whose header does not contain exactly the declared fields are rejected. Their records, and any others
    that fail type conversion, are quarantined alongside the staged rows in the store at ``<location>/staging``.
    With ``like_first_file``, each export's schema is taken from its first file, including any extra columns.
    """
    staging = _staging_store(spark, location)

    def stage_folder(table: str, folder: str, fields: Fields) -> DataFrame:
        export = open_csv_export(spark, folder, fields)
        return stage_export(
            export.like_first_file() if like_first_file else export, staging, table
        )

    sources = {
        "reviews": (reviews_folder, review_fields),
        "catalog": (catalog_folder, catalog_fields),
    }
    staged = run_concurrently(
        spark,
        {
            table: partial(stage_folder, table, *source)
            for table, source in sources.items()
        },
    )
    staging.commit()
    return build_warehouse(staged["reviews"], staged["catalog"], location)


def count_rejected_records(warehouse: Warehouse) -> DataFrame:
    """Count the records rejected by the latest :func:`load_from_csv`, by export, reason and column."""
    staging = _staging_store(warehouse.spark, warehouse.location)
    rejected_records = union_all(
        get_rejected_records(staging.read(export).filter("set_aside")).withColumn(
            "export", lit(export)
        )
        for export in ("reviews", "catalog")
    )
    return rejected_records.groupBy("export", "reason", "bad_column").agg(
        count("*").alias("refused_records")
    )


def _staging_store(spark: SparkSession, location: str) -> TableStore:
    return TableStore(spark, f"{location}/staging")
