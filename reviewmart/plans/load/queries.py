"""Queries that run the warehouse load or build individual tables from a data folder, writing to scratch storage."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewmart.operators.keys import DimensionMembers, assign_surrogate_keys
from reviewmart.operators.ordered import quantile_blocks
from reviewmart.plans.inputs import CSV_ARCHIVES, InputTables
from reviewmart.plans.load import cleaning, dimensions
from reviewmart.plans.load.build import build_warehouse
from reviewmart.plans.load.facts import (
    REVIEW_FACT_INPUTS,
    build_playtime_facts,
    build_review_facts,
)
from reviewmart.plans.load.ingest import load_from_csv, stage_export
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.schemas import ROW_NO, WAREHOUSE_TABLES
from reviewmart.session import run_concurrently
from reviewmart.sources.csv_files import restore_files
from reviewmart.sources.scratch import materialize, materialize_all, scratch_path
from reviewmart.sources.store import TableStore

FACT_KEYS = (
    "review_id",
    "author_id",
    "game_id",
    "language_id",
    "date_id",
    "developer_id",
    "category_id",
    "genre_id",
    "method_of_acquisition_id",
)


def build_scratch_warehouse(data: InputTables) -> Warehouse:
    """Build a warehouse in scratch storage from a data folder's exports."""
    return build_warehouse(
        data.raw_reviews, data.raw_catalog, scratch_path(data.spark, "warehouse")
    )


def restored_csv_folder(data: InputTables, archive: str) -> str:
    """Extract one of a data folder's CSV archives to scratch storage and return the output folder."""
    folder = scratch_path(data.spark, archive)
    restore_files(data.csv_export(archive).records, folder)
    return folder


def warehouse_load_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from CSV files and return each review's keys and post-review playtime percentage."""
    data = InputTables(spark, data_dir)
    folders = run_concurrently(
        spark,
        {
            archive: partial(restored_csv_folder, data, archive)
            for archive in CSV_ARCHIVES
        },
    )
    warehouse = load_from_csv(
        spark,
        folders["review_csv"],
        folders["catalog_csv"],
        scratch_path(spark, "warehouse"),
    )
    return warehouse.joined_facts().select(*FACT_KEYS, "percentage_played_after_review")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the typed exports, register its tables as views and return their row counts."""
    warehouse = build_scratch_warehouse(InputTables(spark, data_dir))
    warehouse.register_views(WAREHOUSE_TABLES)
    return warehouse.row_counts()


def warehouse_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten rows from each warehouse table."""
    return build_scratch_warehouse(InputTables(spark, data_dir)).preview()


def ingest_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived review CSV records as typed, numbered rows."""
    return _ingest(InputTables(spark, data_dir), "review_csv", "reviews")


def ingest_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived catalog CSV records as typed, numbered rows."""
    return _ingest(InputTables(spark, data_dir), "catalog_csv", "catalog")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated reviews with their text, UTC timestamps, edited flag and playtime percentages."""
    return cleaning.with_measures(
        cleaning.clean_reviews(InputTables(spark, data_dir).raw_reviews, keep_text=True)
    )


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated catalog rows, limited to the columns that the warehouse stores."""
    return cleaning.clean_catalog(InputTables(spark, data_dir).raw_catalog)


def dim_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language dimension."""
    return _build_review_dimension(InputTables(spark, data_dir), dimensions.languages)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one member per second in which a review was created."""
    return _build_review_dimension(InputTables(spark, data_dir), dimensions.dates).drop(
        "second"
    )


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author dimension."""
    return _build_review_dimension(InputTables(spark, data_dir), dimensions.authors)


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game dimension from all reviewed games, including those missing from the catalog."""
    return _build_catalog_dimension(InputTables(spark, data_dir), dimensions.games)


def dim_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the developer dimension from the developers listed for reviewed games."""
    return _build_catalog_dimension(
        InputTables(spark, data_dir),
        partial(dimensions.list_items, column="developers"),
    )


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from the category items listed for reviewed games."""
    return _build_catalog_dimension(
        InputTables(spark, data_dir),
        partial(dimensions.list_items, column="categories"),
    )


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre dimension from the genre items listed for reviewed games."""
    return _build_catalog_dimension(
        InputTables(spark, data_dir), partial(dimensions.list_items, column="genres")
    )


def dim_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the acquisition dimension from the combinations of purchase, free-copy and early-access flags."""
    return _build_catalog_dimension(
        InputTables(spark, data_dir), dimensions.acquisitions
    )


def fact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table, computing only the four dimensions it references."""
    reviews = materialize(
        cleaning.with_measures(InputTables(spark, data_dir).reviews).selectExpr(
            *REVIEW_FACT_INPUTS
        )
    )
    members_by_table = {
        "dim_language": dimensions.languages(reviews),
        "dim_date": dimensions.dates(reviews),
        "dim_author": dimensions.authors(reviews),
        "dim_game": dimensions.game_id_members(reviews),
    }
    return build_review_facts(reviews, _numbered(members_by_table, reviews)).select(
        *WAREHOUSE_TABLES["fact_review"]
    )


def fact_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the playtime fact table, computing only the six dimensions it references."""
    data = InputTables(spark, data_dir)
    reviews, entries = materialize_all(
        cleaning.with_measures(data.reviews).drop("review_text_digest"), data.entries
    )
    members_by_table = {
        "dim_author": dimensions.authors(reviews),
        "dim_game": dimensions.game_id_members(reviews),
        **dimensions.catalog_dependent_members(
            materialize(dimensions.get_first_game_reviews(reviews, entries))
        ),
    }
    return build_playtime_facts(reviews, entries, _numbered(members_by_table, reviews))


def _ingest(data: InputTables, archive: str, table: str) -> DataFrame:
    staging = TableStore(data.spark, scratch_path(data.spark, "staging"))
    staged_df = stage_export(data.csv_export(archive), staging, table)
    staging.commit()
    return staged_df


def _build_review_dimension(
    data: InputTables, extract_members: Callable[[DataFrame], DimensionMembers]
) -> DataFrame:
    """Build one dimension, skipping review deduplication because a duplicate never introduces a new member."""
    members = extract_members(cleaning.with_measures(data.complete_reviews))
    return assign_surrogate_keys(
        members, blocks=quantile_blocks(data.raw_reviews, ROW_NO)
    )


def _build_catalog_dimension(
    data: InputTables, extract_members: Callable[[DataFrame], DimensionMembers]
) -> DataFrame:
    return _build_review_dimension(
        data,
        lambda reviews: extract_members(
            dimensions.get_first_game_reviews(reviews, data.entries)
        ),
    )


def _numbered(
    members_by_table: Mapping[str, DimensionMembers], reviews: DataFrame
) -> dict[str, DataFrame]:
    blocks = quantile_blocks(reviews, ROW_NO)
    return dict(
        zip(
            members_by_table,
            materialize_all(
                *(
                    assign_surrogate_keys(members, blocks=blocks)
                    for members in members_by_table.values()
                )
            ),
        )
    )
