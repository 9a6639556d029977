"""Test that job cost scales with input size rather than with the amount of data already stored."""

import random

import pytest
from pyspark.sql.functions import col, expr, lit

from reviewmart.operators.cooccurrence import top_cooccurring_items
from reviewmart.operators.membership import filter_new_keys
from reviewmart.operators.quantiles import rank_distinct_values
from reviewmart.plans.load.build import append_reviews, build_warehouse
from reviewmart.plans.load.ingest import load_from_csv
from reviewmart.plans.maintenance import current, summary
from reviewmart.plans.reports import reports
from reviewmart.plans.reports.totals import WarehouseTotals
from reviewmart.registry import QUERIES
from reviewmart.schemas import CATALOG_FIELDS, REVIEW_FIELDS
from reviewmart.sources.scratch import materialize
from reviewmart.sources.store import TableStore
from reviewmart.streaming import opinions
from tests.comparing import collect_sorted_rows
from tests.measuring import measured
from tests.rows import (
    NEW_YEAR_2020,
    make_csv_records,
    make_df,
    make_game,
    review,
    write_csv,
)

STORED_ROW_COUNT = 60_000


def nth_review(index: int, row_no: int, **changes) -> dict:
    return review(
        row_no,
        author_steamid=index,
        timestamp_created=NEW_YEAR_2020 + 3000 * index,
        **changes,
    )


@pytest.fixture(scope="module")
def export(spark):
    """Return reviews spanning almost six years, one per author, in non-chronological order."""
    index = expr(f"id * 7919 % {STORED_ROW_COUNT}")
    timestamp = NEW_YEAR_2020 + 3000 * index
    overrides = {
        "row_no": col("id"),
        "author_steamid": index,
        "timestamp_created": timestamp,
        "timestamp_updated": timestamp,
    }
    defaults = {
        name: lit(review(0)[name]).cast(dtype) for name, dtype in REVIEW_FIELDS.items()
    }
    return materialize(
        spark.range(STORED_ROW_COUNT).withColumns(defaults | overrides).drop("id")
    )


@pytest.fixture
def small_files(spark):
    """Simulate a large export that exceeds the broadcast threshold and is stored in many files."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "32k",
        "spark.sql.files.maxRecordsPerFile": "2000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.usefixtures("small_files")
def test_small_append_and_single_year_report_avoid_full_scan(spark, export, tmp_path):
    build_warehouse(
        export, make_df(spark, "game_catalog", [make_game(0)]), str(tmp_path)
    )
    batch = [
        nth_review(0, STORED_ROW_COUNT),
        nth_review(STORED_ROW_COUNT - 1, STORED_ROW_COUNT + 1),
    ]
    batch += [
        nth_review(31_000, STORED_ROW_COUNT + 2, votes_funny=1),
        nth_review(-1, STORED_ROW_COUNT + 3),
    ]
    with measured(spark) as metrics:
        warehouse = append_reviews(make_df(spark, "review_feed", batch), str(tmp_path))
    assert metrics.rows_read < STORED_ROW_COUNT / 3
    counts = warehouse.check_keys()
    assert (counts["fact_review"], counts["dim_author"], counts["dim_date"]) == (
        STORED_ROW_COUNT + 2,
        STORED_ROW_COUNT + 1,
        STORED_ROW_COUNT + 1,
    )

    with measured(spark) as metrics:
        (report_row,) = reports.game_recommendation(
            WarehouseTotals(warehouse), "Alpha", 2021
        ).collect()
    assert report_row.total_reviews == 365 * 86_400 // 3000 > metrics.rows_read - 10


@pytest.mark.usefixtures("small_files")
def test_upserting_one_review_writes_one_row(spark, export, tmp_path):
    current.store_current_reviews(export, str(tmp_path))
    summary.build_summary(export, str(tmp_path))
    batch_df = make_df(
        spark,
        "review_feed",
        [
            nth_review(5, STORED_ROW_COUNT, timestamp_updated=2**32),
            nth_review(9, STORED_ROW_COUNT + 1),
        ],
    )
    with measured(spark) as metrics:
        current.upsert_reviews(batch_df.limit(1), str(tmp_path))
    assert metrics.rows_written == 1 and metrics.rows_read < 10
    with measured(spark) as metrics:
        store = summary.refresh_summary(batch_df, str(tmp_path))
    assert metrics.rows_written < 5 and metrics.rows_read < STORED_ROW_COUNT / 10
    outcomes_df = current.CURRENT_REVIEWS.read(store).groupBy("outcome").count()
    assert collect_sorted_rows(outcomes_df) == [
        ("kept", STORED_ROW_COUNT - 1),
        ("updated", 1),
    ]
    assert collect_sorted_rows(
        summary.read_summary(store).groupBy().sum("reviews", "added_reviews")
    ) == [(STORED_ROW_COUNT + 1, 1)]


@pytest.mark.usefixtures("small_files")
def test_current_version_lookup_avoids_full_scan(spark, export, tmp_path):
    opinions.seed_versions(export, str(tmp_path))
    keys_df = spark.range(7, STORED_ROW_COUNT, 25_000).selectExpr(
        "id AS author_steamid", "10L AS app_id"
    )
    with measured(spark) as metrics:
        assert (
            opinions.VERSIONS.read_matching(
                TableStore(spark, str(tmp_path)), keys_df
            ).count()
            == 3
        )
    assert metrics.rows_read < STORED_ROW_COUNT / 5


def test_csv_text_is_shuffled_once_and_written_twice(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        review(
            0, review_text=f"{rng.randbytes(9000).hex()}\n{rng.randbytes(1000).hex()}"
        )
        for _ in range(300)
    ]
    write_csv(tmp_path / "reviews.csv", make_csv_records(list(REVIEW_FIELDS), rows))
    write_csv(
        tmp_path / "games.csv", make_csv_records(list(CATALOG_FIELDS), [make_game(0)])
    )
    with measured(spark) as metrics:
        warehouse = load_from_csv(
            spark,
            f"{tmp_path}/reviews.csv",
            f"{tmp_path}/games.csv",
            f"{tmp_path}/warehouse",
        )
    input_bytes = (tmp_path / "reviews.csv").stat().st_size
    assert warehouse.read("fact_review").count() == len(rows)
    assert (
        0.5 < metrics.bytes_shuffled / input_bytes < 1.2
        and 1 < metrics.bytes_written / input_bytes < 2.2
    )


def test_warehouse_build_job_count_is_bounded(spark, sample_data):
    with measured(spark) as metrics:
        QUERIES["warehouse_build"](spark, sample_data).collect()
    assert metrics.jobs <= 60


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_ranking_small_groups_has_similar_shuffle_cost_to_window_function(spark):
    df = materialize(
        spark.range(STORED_ROW_COUNT).selectExpr(
            "id % 300 AS key", "pow(1.0002, id) AS value"
        )
    )
    with measured(spark) as baseline:
        counts_df = df.groupBy("key", "value").count()
        materialize(
            counts_df.selectExpr(
                "*", "sum(count) OVER (PARTITION BY key ORDER BY value) AS through"
            )
        )
    with measured(spark) as metrics:
        materialize(rank_distinct_values(df, "key", "value"))
    assert metrics.bytes_shuffled < 1.3 * baseline.bytes_shuffled


def test_cooccurrence_avoids_pair_explosion_with_many_large_baskets(spark):
    grid_df = spark.range(100 * 400).selectExpr(
        "id DIV 400 AS basket", "id % 400 AS item"
    )
    basket_items_df = materialize(grid_df.filter("xxhash64(basket, item) > 0"))
    with measured(spark) as metrics:
        assert (
            top_cooccurring_items(basket_items_df, 3, 2, tile_items=100).count()
            == 3 * 400
        )
    assert metrics.rows_written < 400 * 399 / 2 and metrics.bytes_shuffled < 1_000_000


@pytest.mark.usefixtures("small_files")
def test_large_batch_with_scattered_keys_does_not_shuffle_history(spark):
    columns = ["id AS second", "unhex(sha2(string(id), 256)) AS fingerprint"]
    history_df = materialize(spark.range(STORED_ROW_COUNT).selectExpr(*columns))
    batch_df = materialize(
        spark.range(0, 2 * STORED_ROW_COUNT, 40).selectExpr(*columns)
    )
    with measured(spark) as metrics:
        new_keys = collect_sorted_rows(
            filter_new_keys(batch_df, history_df, ["second", "fingerprint"]), "second"
        )
    assert new_keys == [
        (second,) for second in range(STORED_ROW_COUNT, 2 * STORED_ROW_COUNT, 40)
    ]
    assert metrics.bytes_shuffled < STORED_ROW_COUNT * 32 / 4
