"""Helpers for unioning multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per table with its name in ``label_col`` and its ``row_count``, computed in a single job."""
    origins = union_all(
        df.selectExpr(f"{i} AS origin") for i, df in enumerate(tables.values())
    )
    counts = origins.selectExpr(
        *(f"count_if(origin = {i}) AS {name}" for i, name in enumerate(tables))
    )
    return counts.unpivot([], list(tables), label_col, "row_count")
