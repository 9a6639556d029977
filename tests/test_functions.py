"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from reviewmart.functions import lists, times
from reviewmart.functions.digests import row_digest
from reviewmart.functions.measures import exact_percent, float_percent


def evaluate(spark, column, value_sql="NULL"):
    return spark.sql(f"SELECT {value_sql} AS value").select(column).first()[0]


@pytest.mark.parametrize(
    ("part", "whole", "in_floats", "exactly"),
    [
        (23, 160, 14.37, 14.38),
        (1, 32, 3.13, 3.13),
        (0, 0, None, None),
        (10**12, 3 * 10**12, 33.33, 33.33),
    ],
)
def test_float_and_exact_percent_rounding(spark, part, whole, in_floats, exactly):
    counts = lit(part).cast("bigint"), lit(whole).cast("bigint")
    assert evaluate(spark, float_percent(*counts)) == in_floats
    assert evaluate(spark, exact_percent(*counts)) == exactly


def test_year_boundary_is_utc_midnight(spark):
    assert evaluate(spark, times.utc_year("value"), "1577836799") == 2019
    assert evaluate(spark, times.utc_year("value"), "1577836800") == 2020
    assert evaluate(
        spark, times.month_start(times.epoch_month("value")), "1577836799"
    ) == date(2019, 12, 1)


def test_preserves_timestamps_in_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2020, 3, 8, 2, 30, 0, 123000)
    assert (
        evaluate(spark, times.precise_utc_timestamp("value"), "1583634600.123D")
        == dst_gap_time
    )
    assert (
        evaluate(
            spark, times.ceil_epoch_second("value"), f"TIMESTAMP_NTZ '{dst_gap_time}'"
        )
        == 1583634601
    )
    assert (
        evaluate(
            spark,
            times.ceil_epoch_second("value"),
            "TIMESTAMP_NTZ '2020-03-08 02:30:00'",
        )
        == 1583634600
    )


def test_splitting_preserves_item_whitespace_and_left_trims_tags(spark):
    assert evaluate(spark, lists.items(lit("a;; b;"))) == ["a", "", " b", ""]
    assert evaluate(spark, lists.distinct_items(lit("a;;a; b;"))) == ["a", " b"]
    assert evaluate(spark, lists.split_tags(lit("a,  a,\tb ,"))) == [
        "a",
        "a",
        "\tb ",
        "",
    ]
    assert evaluate(spark, lists.first_item_tags(lit("a, a,;c"))) == ["a", ""]


def test_row_digests_match_only_for_equal_rows(spark):
    fields = {"a": "string", "b": "string", "c": "double"}
    df = spark.createDataFrame(
        [("x,", "y", 0.0), ("x,", "y", -0.0), ("x", ",y", 0.0)], list(fields)
    )
    zero, negative_zero, shifted_delimiter = (
        row[0] for row in df.select(row_digest(fields)).collect()
    )
    assert zero == negative_zero != shifted_delimiter
    assert df.select(row_digest(dict(reversed(fields.items())))).first()[0] == zero
