"""Column name normalisation, null filtering and deduplication.

Deduplication uses aggregation rather than a window function, so map-side partial aggregation reduces
the duplicates of a row or key to one per task before the shuffle.
"""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, min_by, struct

from reviewmart.schemas import ROW_NO, SchemaError, quoted


def normalize_name(name: str) -> str:
    """Lowercase a column name and replace each dot and space with an underscore."""
    return re.sub(r"[. ]", "_", name.lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names, raising :class:`SchemaError` if any of them collide."""
    names = [normalize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(
            f"columns share a name once normalised: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def has_value_sql(name: str, dtype: str) -> str:
    """Build a SQL predicate that checks that a column of the given type is neither null nor NaN."""
    col = quoted(name)
    return (
        f"({col} IS NOT NULL AND NOT isnan({col}))"
        if dtype in ("float", "double")
        else f"{col} IS NOT NULL"
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with no null or NaN values."""
    return expr(" AND ".join(has_value_sql(name, dtype) for name, dtype in df.dtypes))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Unlike ``dropna``, this filter is pushed down to Parquet scans."""
    return df.filter(is_complete(df))


def deduplicate_rows(df: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all columns except ``row_no`` and ``ignoring``, keeping the row with the lowest ``row_no``."""
    key_cols = [
        quoted(name) for name in df.columns if name != ROW_NO and name not in ignoring
    ]
    ignored_col_aggs = [
        min_by(name, ROW_NO).alias(name) for name in df.columns if name in ignoring
    ]
    deduplicated = df.groupBy(*key_cols).agg(
        F.min(ROW_NO).alias(ROW_NO), *ignored_col_aggs
    )
    return deduplicated.selectExpr(*map(quoted, df.columns))


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key when sorted by ``order_by``."""
    return _one_per_key(df, keys, min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``."""
    return _one_per_key(df, keys, max_by, order_by)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by: Sequence[Column | str]
) -> DataFrame:
    value_struct = struct(*(quoted(name) for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_chosen")
    )
    return aggregated.select(*keys, "_chosen.*").selectExpr(*map(quoted, df.columns))
