"""Exact ranks and percentiles within groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from reviewmart.operators.ordered import with_preceding_aggregates

# Large groups are sorted in log-scale buckets about 0.01% wide, which suits long-tailed distributions.
_BUCKETS_PER_LOG_UNIT = 8192


def rank_distinct_values(
    df: DataFrame, group_col: str, value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with ``aggregates`` computed over the matching rows.

    ``equal`` counts those rows, ``below`` the group's rows with a smaller value, and ``total`` all rows in the group.
    """
    counts = df.groupBy(group_col, value_col).agg(
        count("*").alias("equal"), *aggregates
    )
    # A nullable bucket would add a filter to one branch of the plan, causing the input to be scanned twice.
    bucket = expr(
        f"coalesce(floor(signum({value_col}) * log1p(abs({value_col})) * {_BUCKETS_PER_LOG_UNIT}), 0)"
    )
    aggs = {"sums": {"below": col("equal")}, "totals": {"total": col("equal")}}
    return with_preceding_aggregates(
        counts,
        within=[group_col],
        order=[value_col],
        blocks=[bucket],
        large_in=df,
        **aggs,
    )


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``total`` row count and the named percentiles, using linear interpolation.

    Spark's built-in ``percentile`` gives the same result, but holds all of a group's distinct values in one buffer.
    """

    def percentile(q: float) -> Column:
        position = f"{q}D * (total - 1)"
        lower = f"max({value_col}) FILTER (WHERE below <= floor({position}))"
        upper = f"max({value_col}) FILTER (WHERE below <= ceil({position}))"
        return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")

    ranked = rank_distinct_values(df, group_col, value_col)
    return ranked.groupBy(group_col, "total").agg(
        *(percentile(q).alias(name) for name, q in quantiles.items())
    )
