"""Tests for full loads, incremental loads and publishing of the warehouse, including failure recovery and idempotency."""

import json
from datetime import datetime
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, get, lit

from reviewmart.operators.sampling import sample_rows
from reviewmart.plans.inputs import InputTables
from reviewmart.plans.load.build import (
    append_reviews,
    build_warehouse,
    ensure_warehouse,
)
from reviewmart.plans.load.cleaning import clean_reviews
from reviewmart.plans.load.warehouse import IntegrityError, Warehouse
from reviewmart.plans.maintenance.backfill import backfill_late_games
from reviewmart.plans.reports.publish import (
    EXTRACT,
    REPORTS,
    publish_extract,
    publish_reports,
)
from reviewmart.plans.reports.queries import FEATURED_GAME, FEATURED_YEAR
from reviewmart.plans.reports.reports import reviews_by_acquisition
from reviewmart.registry import QUERIES
from reviewmart.schemas import WAREHOUSE_TABLES, SchemaError
from reviewmart.session import temporary_settings
from reviewmart.sources.deliveries import split_into_deliveries
from tests.comparing import assert_matches_reference_sql, collect_sorted_rows
from tests.rows import make_df, make_game, review


@pytest.fixture(scope="module")
def data(spark, awkward_data):
    return InputTables(spark, awkward_data)


@pytest.fixture(scope="module")
def location(data, tmp_path_factory):
    return build_warehouse(
        data.raw_reviews, data.raw_catalog, str(tmp_path_factory.mktemp("warehouse"))
    ).location


def read_warehouse_rows(spark, location) -> dict[str, list[tuple]]:
    return {
        table: collect_sorted_rows(df)
        for table, df in Warehouse(spark, str(location)).star().items()
    }


@pytest.mark.parametrize("absent", ["weighted_vote_score", "genres"])
def test_missing_column_fails_before_any_write(data, tmp_path, absent):
    with pytest.raises(SchemaError, match=absent):
        build_warehouse(
            data.raw_reviews.drop(absent), data.raw_catalog.drop(absent), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_cleaning_considers_extra_columns(spark):
    note_col = get(array(lit("x"), lit("x"), lit("y")), col("row_no").cast("int"))
    raw_df = make_df(spark, "game_reviews", map(review, range(4))).withColumn(
        "Editor's.Note", note_col
    )
    assert collect_sorted_rows(clean_reviews(raw_df), "row_no") == [(0,), (2,)]


def test_failed_rebuild_preserves_previous_load_and_retry_replaces_it(
    spark, data, location, tmp_path, stop_once
):
    build_warehouse(
        make_df(spark, "game_reviews", [review(5)]),
        make_df(spark, "game_catalog", []),
        str(tmp_path),
    )
    snapshot = read_warehouse_rows(spark, tmp_path)
    assert (
        snapshot["dim_game"] == [(1, 10, "Unknown")]
        and snapshot["fact_playtime"] == snapshot["dim_acquisition"] == []
    )

    stop_once("append", table="fact_playtime")
    with pytest.raises(InterruptedError):
        build_warehouse(data.raw_reviews, data.raw_catalog, str(tmp_path))
    assert read_warehouse_rows(spark, tmp_path) == snapshot

    build_warehouse(data.raw_reviews.repartition(5), data.raw_catalog, str(tmp_path))
    assert read_warehouse_rows(spark, tmp_path) == read_warehouse_rows(spark, location)


def test_incremental_loads_match_full_load_after_failure_and_replay(
    spark, data, location, tmp_path, stop_once
):
    first_batch, second_batch, third_batch = split_into_deliveries(data.raw_reviews, 3)
    initial_warehouse = build_warehouse(first_batch, data.raw_catalog, str(tmp_path))
    stop_once("append", table="fact_review")
    with pytest.raises(InterruptedError):
        append_reviews(second_batch, str(tmp_path))
    for batch in (second_batch, third_batch, second_batch):
        updated_warehouse = append_reviews(batch, str(tmp_path))
    assert read_warehouse_rows(spark, tmp_path) == read_warehouse_rows(spark, location)
    assert all(
        set(updated_warehouse.folders(table)) >= set(initial_warehouse.folders(table))
        for table in WAREHOUSE_TABLES
    )


def test_append_rejects_reused_row_no(spark, location):
    existing_row_no = (
        Warehouse(spark, location).read("fact_review").first().review_id - 1
    )
    with pytest.raises(IntegrityError, match="row_no"):
        append_reviews(
            make_df(spark, "review_feed", [review(existing_row_no, language="new")]),
            location,
        )


def test_check_keys_detects_duplicate_and_missing_ids(spark, location):
    warehouse = Warehouse(spark, location)
    assert warehouse.check_keys() == dict(collect_sorted_rows(warehouse.row_counts()))
    warehouse.append("dim_game", warehouse.read("dim_game").filter("id = 1"))
    warehouse.replace("dim_author", warehouse.read("dim_author").filter("id > 2"))
    with pytest.raises(
        IntegrityError,
        match="dim_author has 0 repeated and 2 missing ids; dim_game has 1 repeated",
    ):
        warehouse.check_keys()


def test_registered_views_are_queryable_by_name(spark, location):
    Warehouse(spark, location).register_views(WAREHOUSE_TABLES)
    joined_df = spark.sql(
        "SELECT * FROM fact_review JOIN dim_language ON language_id = id"
    )
    assert joined_df.count() == spark.table("fact_review").count() > 0


def test_catalog_tables_are_visible_to_other_sessions(spark, location, tmp_path):
    ensure_warehouse(make_df(spark, "game_catalog", []), str(tmp_path))
    for warehouse_path in (str(tmp_path), location):
        Warehouse(spark, warehouse_path).name_in_catalog("mart")
        catalog_tables = {
            table: spark.newSession().table(f"mart.{table}")
            for table in WAREHOUSE_TABLES
        }
        assert {
            table: dict(df.dtypes) for table, df in catalog_tables.items()
        } == WAREHOUSE_TABLES
        assert {
            table: collect_sorted_rows(df) for table, df in catalog_tables.items()
        } == read_warehouse_rows(spark, warehouse_path)


def test_preview_samples_up_to_ten_rows_per_table(spark, awkward_data, location):
    preview = QUERIES["warehouse_preview"](spark, awkward_data).collect()
    for table, rows in read_warehouse_rows(spark, location).items():
        sample, rows_by_id = [row for row in preview if row.table_name == table], {
            row[0]: row for row in rows
        }
        assert sorted(row.draw_no for row in sample) == list(
            range(1, min(10, len(rows)) + 1)
        )
        assert len({row.row_id for row in sample}) == len(sample) and {
            row.table_rows for row in sample
        } == {len(rows)}
        for row in sample:
            json_values = [
                f"{value:%FT%T.%f}" if isinstance(value, datetime) else value
                for value in rows_by_id[row.row_id]
            ]
            assert json.loads(row.row_json) == dict(
                zip(WAREHOUSE_TABLES[table], json_values)
            )


def test_review_sample_returns_ten_raw_rows(spark, data, awkward_data):
    sample_df = QUERIES["review_sample"](spark, awkward_data)
    assert collect_sorted_rows(sample_df, "draw_no") == [
        (draw_no,) for draw_no in range(1, 11)
    ]
    assert sample_df.drop("draw_no").exceptAll(data.raw_reviews).isEmpty()
    assert collect_sorted_rows(sample_df, "row_no") == collect_sorted_rows(
        sample_rows(data.raw_reviews.select("row_no"), "row_no"), "row_no"
    )


def test_backfill_preserves_ids_and_is_idempotent(spark, tmp_path):
    reviews = [
        review(0, app_id=20, received_for_free=True),
        review(1, app_id=10),
        review(2, app_id=30),
    ]
    catalog_df = make_df(spark, "game_catalog", [make_game(0, 10, name="Unknown")])
    build_warehouse(make_df(spark, "game_reviews", reviews), catalog_df, str(tmp_path))
    late_games = [
        make_game(8, 20, name="Late", developers="East;North"),
        make_game(9, 20, name="Later"),
        make_game(7, 10),
        make_game(6, 40),
    ]
    changes_df = make_df(spark, "catalog_feed", late_games)

    backfilled_df = backfill_late_games(changes_df, str(tmp_path))

    assert collect_sorted_rows(
        backfilled_df,
        "author_playtime_id",
        "game_id",
        "developer_id",
        "method_of_acquisition_id",
    ) == [(1, 1, 2, 2)]
    snapshot = read_warehouse_rows(spark, tmp_path)
    assert snapshot["dim_game"] == [
        (1, 20, "Late"),
        (2, 10, "Unknown"),
        (3, 30, "Unknown"),
    ]
    assert snapshot["dim_developer"] == [(1, "North"), (2, "East")]
    assert backfill_late_games(changes_df, str(tmp_path)).isEmpty()
    assert read_warehouse_rows(spark, tmp_path) == snapshot
    updated_warehouse = append_reviews(
        make_df(spark, "review_feed", [review(3, app_id=40)]), str(tmp_path)
    )
    assert updated_warehouse.check_keys()["fact_playtime"] == 3


def test_published_reports_match_reference_sql_and_overwrite_previous_output(
    spark, awkward_data, location, tmp_path
):
    warehouse = Warehouse(spark, location)
    previous_reports = publish_reports(
        warehouse, str(tmp_path), "No Such Game", FEATURED_YEAR
    )
    last_report_df = previous_reports[max(previous_reports)]
    assert last_report_df.isEmpty() and len(last_report_df.columns) == 4

    publish_reports(warehouse, str(tmp_path), FEATURED_GAME, FEATURED_YEAR)

    report_dirs = list((tmp_path / REPORTS).glob("q*"))
    assert len(report_dirs) == 11
    for report_dir in report_dirs:
        assert_matches_reference_sql(
            spark.read.parquet(str(report_dir)),
            awkward_data,
            report_dir.name.partition("_")[2],
        )


def test_external_reader_sees_only_latest_extract_partitioned_by_year(
    spark, location, tmp_path
):
    reviews_df = make_df(spark, "game_reviews", [review(0, timestamp_created=10**9)])
    catalog_df = make_df(spark, "game_catalog", [])
    for warehouse in (
        build_warehouse(reviews_df, catalog_df, f"{tmp_path}/other"),
        Warehouse(spark, location),
    ):
        publish_extract(warehouse, str(tmp_path))
        years = collect_sorted_rows(
            warehouse.read("dim_date").select("year").distinct()
        )
        assert sorted(
            partition_dir.name for partition_dir in tmp_path.glob(f"{EXTRACT}/y*")
        ) == [f"year={year}" for (year,) in years]
        published_ids = duckdb.sql(
            f"SELECT review_id FROM '{tmp_path}/{EXTRACT}/**/*.parquet' ORDER BY 1"
        ).fetchall()
        assert published_ids == collect_sorted_rows(
            warehouse.read("fact_review"), "review_id"
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_paired_counts_raise_on_bigint_overflow_unless_widened(spark, ansi):
    games_df = spark.sql(
        "SELECT 1L AS id, 'Huge' AS name, 4000000000 AS reviews, 3000000000 AS purchased, 1L AS free"
    )
    totals = SimpleNamespace(matched_games=lambda: games_df)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_sorted_rows(reviews_by_acquisition(totals, wide=True)) == [
            (1, "Huge", 12 * 10**18, 4 * 10**9)
        ]
        with pytest.raises(SparkRuntimeException, match="does not fit a bigint"):
            reviews_by_acquisition(totals).collect()
