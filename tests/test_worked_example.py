"""Load seven reviews and four catalog rows from CSV and check every table and report against hand-computed results."""

import json

import pytest

from reviewmart.plans.inputs import InputTables
from reviewmart.plans.load.ingest import load_from_csv
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.plans.reports import reports
from reviewmart.plans.reports.publish import build_report_suite
from reviewmart.plans.reports.totals import ExportTotals, WarehouseTotals
from reviewmart.schemas import CATALOG_FIELDS, REVIEW_FIELDS, WAREHOUSE_TABLES
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import (
    DAY,
    NEW_YEAR_2020,
    make_csv_records,
    make_game,
    moment,
    review,
    write_csv,
    write_data_folder,
)

EVE, MIDNIGHT, MORNING, FEBRUARY = (
    NEW_YEAR_2020 + offset for offset in (-1, 0, 3600, 31 * DAY)
)

CATALOG = [
    make_game(
        0,
        10,
        name="Alpha",
        developers="North;South",
        categories="Solo, Co-op",
        genres="Action, Indie",
    ),
    make_game(
        1, 20, name="Beta", developers="South", categories="Solo", genres="Indie;RPG"
    ),
    make_game(
        2, 20, name="Beta II", developers="East", categories="Solo", genres="RPG"
    ),
    make_game(
        3,
        30,
        name="Gamma",
        developers="West",
        categories="Solo",
        genres="RPG",
        about_the_game=None,
    ),
]

_COLUMNS = (
    "app_id language author_steamid timestamp_created timestamp_updated recommended votes_helpful votes_funny "
    "steam_purchase received_for_free written_during_early_access "
    "author_playtime_forever author_playtime_last_two_weeks author_playtime_at_review"
).split()
_VALUES = [
    (20, "es", 101, EVE, EVE, True, 1, 0, True, False, False, 100, 10, 50),
    (20, "es", 101, EVE, EVE, True, 1, 0, True, False, False, 100, 10, 50),
    (10, None, 104, MIDNIGHT, MIDNIGHT, True, 0, 0, True, False, False, 10, 0, 0),
    (10, "en", 102, MIDNIGHT, MORNING, True, 2, 1, True, False, False, 200, 50, 50),
    (10, "en", 101, MORNING, MORNING, False, 0, 0, False, True, False, 0, 0, 0),
    (30, "en", 103, EVE, EVE, True, 0, 3, True, True, True, 60, 0, 30),
    (10, "es", 103, FEBRUARY, FEBRUARY, True, 0, 0, False, False, False, 40, 10, 50),
]
REVIEWS = [
    review(row_no, **dict(zip(_COLUMNS, values)))
    for row_no, values in enumerate(_VALUES)
]

EXPECTED_DIMENSIONS = {
    "dim_language": [(1, "es"), (2, "en")],
    "dim_date": [
        (1, moment(EVE), 2019, 12, 31),
        (2, moment(MIDNIGHT), 2020, 1, 1),
        (3, moment(MORNING), 2020, 1, 1),
        (4, moment(FEBRUARY), 2020, 2, 1),
    ],
    "dim_game": [(1, 20, "Beta"), (2, 10, "Alpha"), (3, 30, "Unknown")],
    "dim_author": [(1, 101), (2, 102), (3, 103)],
    "dim_developer": [(1, "South"), (2, "North")],
    "dim_category": [(1, "Solo"), (2, "Solo, Co-op")],
    "dim_genre": [(1, "Indie"), (2, "RPG"), (3, "Action, Indie")],
    "dim_acquisition": [
        (1, True, False, False),
        (2, False, True, False),
        (3, False, False, False),
    ],
}

EXPECTED_REPORTS = [
    [("Indie", 85), ("Action", 80)],
    [("Solo", 85), ("Co-op", 80)],
    [("South", 100), ("North", 80)],
    [("es", 100, 0), ("en", 66.67, 33.33)],
    [(5, 2, 40, 2, 40, 1, 20)],
    [(1, "Beta", 1, 0), (2, "Alpha", 3, 3)],
    [(1, "Beta", 50, 100), (2, "Alpha", 16.67, 66.67)],
    [(2019, 2), (2020, 3)],
    [(2019, "Beta", 1), (2019, "Unknown", 1), (2020, "Alpha", 3)],
    [("Alpha", 2020, 1, 2), ("Alpha", 2020, 2, 1)],
    [("Alpha", 2020, 66.67, 3)],
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    dotted_header = [name.replace("author_", "author.") for name in REVIEW_FIELDS]
    write_csv(
        base_dir / "reviews" / "a.csv",
        make_csv_records(list(REVIEW_FIELDS), REVIEWS[:1], header=dotted_header),
    )
    write_csv(
        base_dir / "reviews" / "b.csv",
        make_csv_records(sorted(REVIEW_FIELDS), REVIEWS[1:], quote_all=True),
        "\r\n",
    )
    write_csv(
        base_dir / "catalog" / "all.csv",
        make_csv_records(list(CATALOG_FIELDS), CATALOG),
    )
    load_from_csv(
        spark, f"{base_dir}/reviews", f"{base_dir}/catalog", f"{base_dir}/warehouse"
    )
    return Warehouse(spark, f"{base_dir}/warehouse")


@pytest.fixture(scope="module", params=["warehouse", "exports"])
def totals(request, spark, warehouse, tmp_path_factory):
    if request.param == "warehouse":
        return WarehouseTotals(warehouse)
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("exports"), game_reviews=REVIEWS, game_catalog=CATALOG
    )
    return ExportTotals(InputTables(spark, data_dir))


def test_tables_match_declared_schemas(warehouse):
    actual_schemas = {table: df.dtypes for table, df in warehouse.star().items()}
    assert actual_schemas == {
        table: list(fields.items()) for table, fields in WAREHOUSE_TABLES.items()
    }


@pytest.mark.parametrize("table", EXPECTED_DIMENSIONS)
def test_dimension_matches_expected_rows(warehouse, table):
    assert collect_sorted_rows(warehouse.read(table)) == EXPECTED_DIMENSIONS[table]


def test_review_fact_keeps_unmatched_games_and_id_gaps(warehouse):
    assert collect_sorted_rows(warehouse.read("fact_review")) == [
        (1, 1, 1, 1, 1, 101, 1, 0, False, True),
        (4, 2, 2, 2, 2, 102, 2, 1, True, True),
        (5, 1, 2, 2, 3, 101, 0, 0, False, False),
        (6, 3, 3, 2, 1, 103, 0, 3, False, True),
        (7, 3, 2, 1, 4, 103, 0, 0, False, True),
    ]


def test_playtime_fact_references_first_list_items_of_matched_games(warehouse):
    assert collect_sorted_rows(
        warehouse.read("fact_playtime").drop(
            "last_played", "num_games_owned", "num_reviews"
        )
    ) == [
        (1, 1, 1, 1, 1, 1, 1, 100, 10, 50, 10, 50),
        (4, 2, 2, 2, 2, 3, 1, 200, 50, 50, 25, 75),
        (5, 1, 2, 2, 2, 3, 2, 0, 0, 0, 0, 0),
        (7, 3, 2, 2, 2, 3, 3, 40, 10, 50, 25, -25),
    ]


def test_reports_match_expected_rows(totals):
    for report_df, expected in zip(
        build_report_suite(totals, "Alpha", 2020).values(),
        EXPECTED_REPORTS,
        strict=True,
    ):
        assert_same_rows(report_df.collect(), expected)


def test_unpaired_acquisition_counts(totals):
    assert collect_sorted_rows(
        reports.reviews_by_acquisition(totals, paired=False)
    ) == [(1, "Beta", 1, 0), (2, "Alpha", 1, 1)]


def test_unmatched_games_are_queryable_by_placeholder_name(totals):
    assert collect_sorted_rows(
        reports.game_recommendation(totals, "Unknown", 2019)
    ) == [("Unknown", 2019, 100, 1)]
    assert collect_sorted_rows(reports.game_recommendation(totals, "alpha", 2020)) == []


def test_preview_returns_all_rows_of_small_table(warehouse):
    sample = warehouse.preview().filter("table_name = 'dim_game'").collect()
    assert sorted(row.draw_no for row in sample) == [1, 2, 3]
    assert (
        sorted(tuple(json.loads(row.row_json).values()) for row in sample)
        == EXPECTED_DIMENSIONS["dim_game"]
    )
    assert all(
        row.table_rows == 3 and row.row_id == json.loads(row.row_json)["id"]
        for row in sample
    )
