"""Exact profiling of every column of a table in a single scan."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reviewmart.functions.digests import DIGEST_BYTES, digest_of
from reviewmart.operators.cleaning import has_value_sql
from reviewmart.schemas import quoted


def profile_columns(df: DataFrame, skipping: Collection[str] = ()) -> DataFrame:
    """Return ``missing_rows``, ``sole_cause_rows``, ``distinct_values`` and string ``max_length`` per ``column_name``.

    A value is missing if it is null or NaN. ``sole_cause_rows`` counts rows where only this column is missing,
    that is, the rows lost solely because of this column when incomplete rows are dropped.
    """
    fields = [(name, dtype) for name, dtype in df.dtypes if name not in skipping]
    missing_count_sql = " + ".join(
        f"IF({has_value_sql(name, dtype)}, 0, 1)" for name, dtype in fields
    )
    stack_args = ", ".join(
        f"{i}, {_profile_value_sql(name, dtype)}"
        for i, (name, dtype) in enumerate(fields)
    )
    per_value = (
        df.selectExpr(f"{missing_count_sql} AS _gaps", "*")
        .selectExpr(
            "_gaps",
            f"stack({len(fields)}, {stack_args}) AS (place, present, whole, fraction, bytes, length)",
        )
        .groupBy("place", "present", "whole", "fraction", "bytes")
        .agg(
            expr("count(*) AS cells"),
            expr("count_if(_gaps = 1) AS sole"),
            expr("max(length) AS length"),
        )
    )
    per_column = per_value.groupBy("place").agg(
        expr("sum(cells) FILTER (WHERE NOT present) AS missing_rows"),
        expr("sum(sole) FILTER (WHERE NOT present) AS sole_cause_rows"),
        expr("count_if(present) AS distinct_values"),
        expr("max(length) AS max_length"),
    )
    column_names = df.sparkSession.tvf.posexplode(
        lit([name for name, _ in fields])
    ).toDF("place", "column_name")
    profile = column_names.join(per_column, "place", "left").drop("place")
    return profile.fillna(0, ["missing_rows", "sole_cause_rows", "distinct_values"])


def _profile_value_sql(name: str, dtype: str) -> str:
    """Build SQL that maps a column to the common unpivot schema: present, whole, fraction, bytes, length."""
    column = quoted(name)
    integer_sql = float_sql = bytes_sql = length_sql = "NULL"
    if dtype in ("boolean", "tinyint", "smallint", "int", "bigint"):
        integer_sql = column
    elif dtype in ("float", "double"):
        float_sql = column
    elif dtype == "string":
        # Strings at least as long as a digest are shuffled as their digest, which cannot collide with a shorter string.
        bytes_sql = f"IF(octet_length({column}) < {DIGEST_BYTES}, CAST({column} AS BINARY), {digest_of(column)})"
        length_sql = f"length({column})"
    else:
        bytes_sql = f"CAST({column} AS STRING)"
    return (
        f"{has_value_sql(name, dtype)}, CAST({integer_sql} AS BIGINT), CAST({float_sql} AS DOUBLE), "
        f"CAST({bytes_sql} AS BINARY), CAST({length_sql} AS INT)"
    )
