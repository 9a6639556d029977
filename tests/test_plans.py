"""Test the physical plan properties that determine whether a job scales to much larger inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from reviewmart.operators.joins import lookup
from reviewmart.operators.keys import DimensionMembers, assign_surrogate_keys
from reviewmart.operators.ordered import quantile_blocks
from reviewmart.operators.quantiles import rank_distinct_values
from reviewmart.registry import QUERIES
from reviewmart.session import temporary_settings
from tests.comparing import collect_sorted_rows

# Queries that run as a single plan over the review export, with no materialized intermediate results.
SINGLE_PLAN_QUERIES = [
    "dim_date",
    "dim_game",
    "dim_developer",
    "dim_acquisition",
    "playtime_by_genre",
    "top_game_per_year",
    "game_recommendation",
    "load_reconciliation",
    "input_column_profile",
    "unmatched_games",
    "game_scorecard",
    "developer_scorecard",
    "calendar_rollup",
    "genre_share_by_year",
    "author_profile",
    "playtime_percentiles_by_game",
    "recommendation_by_playtime_decile",
]


@pytest.fixture
def final_plan(spark, sample_data, capsys):
    def run_and_explain(name: str) -> str:
        result_df = QUERIES[name](spark, sample_data)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def fullest_partition(spark):
    """Return a function that measures the fraction of rows in a DataFrame's largest partition, with AQE disabled."""

    def measure_skew(build_df) -> float:
        with temporary_settings(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "32",
            },
        ):
            sizes = [
                row[1]
                for row in build_df()
                .groupBy(spark_partition_id())
                .agg(count(F.hash("*")))
                .collect()
            ]
        return max(sizes) / sum(sizes)

    return measure_skew


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_scans_reviews_once_without_python_udfs_or_nested_loop_joins(final_plan, name):
    plan = final_plan(name)
    assert len(re.findall(r"FileScan parquet \[[^\]]*author_steamid", plan)) == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_deduplication_does_not_shuffle_review_text(final_plan):
    assert not re.search(
        r"Exchange .*review_text#", final_plan("sentiment_by_language")
    )


def test_single_game_report_filters_before_shuffle(final_plan):
    plan = final_plan("game_monthly_reviews")
    assert (
        plan.index("LeftSemi")
        > re.search(r"Exchange .*review_text_digest", plan).start()
    )


@pytest.mark.parametrize("name", ["game_monthly_reviews", "game_recommendation"])
def test_year_filter_is_pushed_down_to_scan(spark, final_plan, name):
    untruncated_plan_conf = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "99",
    }
    with temporary_settings(spark, untruncated_plan_conf):
        pushed_filters = " ".join(
            re.findall(r"PushedFilters: \[(.*?)\]", final_plan(name))
        )
    assert "GreaterThanOrEqual(timestamp_created,1577836800)" in pushed_filters
    assert "LessThan(timestamp_created,1609459200)" in pushed_filters


def test_rankings_apply_partial_limit_before_shuffle(final_plan):
    assert re.search(r"WindowGroupLimit .*Partial", final_plan("top_helpful_reviews"))


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_skewed_key_is_distributed_across_partitions(spark, fullest_partition):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "double(id) AS value"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key", "id AS attribute")
    assert fullest_partition(lambda: skewed_df.join(lookup_df, "key")) > 1 / 3
    assert (
        fullest_partition(
            lambda: lookup(skewed_df, lookup_df, ["key"], spread_by="id", stored=True)
        )
        < 0.1
    )
    assert (
        fullest_partition(lambda: rank_distinct_values(skewed_df, "key", "value")) < 0.1
    )


@pytest.mark.parametrize(
    "row_no", ["id", "shiftleft(1L, 50) + id * 100003", "id * id * id"]
)
def test_surrogate_key_assignment_stays_distributed_for_sparse_row_numbers(
    spark, fullest_partition, row_no
):
    members = DimensionMembers(
        spark.range(2_000_000).selectExpr(f"{row_no} AS row_no", "id AS key"), ["key"]
    )
    sizes = [
        size
        for _, size in members.rows.groupBy(*quantile_blocks(members.rows, "row_no"))
        .count()
        .collect()
    ]
    assert len(sizes) <= 32 and max(sizes) < 0.05 * sum(sizes)
    assert (
        fullest_partition(lambda: assign_surrogate_keys(members).where("id > 0")) < 0.2
    )


@pytest.mark.parametrize("name", ["dim_author", "review_origins"])
def test_ids_are_deterministic_when_lost_shuffle_output_is_recomputed(
    spark, sample_data, name
):
    result_df = QUERIES[name](spark, sample_data)
    expected = collect_sorted_rows(result_df)
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(result_df) == expected
