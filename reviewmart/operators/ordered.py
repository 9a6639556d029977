"""Running aggregates and row numbers over groups that are too large for one task.

A window function sorts each group in a single task. This module splits the sort order into blocks instead: a
window runs within each block, and the much smaller table of block totals supplies the carry from preceding
blocks. Blocks are derived from column values alone, so task retries are deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    shiftright,
    when,
)

from reviewmart.operators.joins import fits_broadcast, shuffle_partitions

# Groups with at most this many rows are not worth splitting into blocks. Affects performance only.
SMALL_GROUP_ROWS = 4096

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 2**15


def integer_blocks(name: str) -> list[Column]:
    """Return block expressions for a possibly sparse 64-bit position: 2^16 values per block, 2^24 totals per window."""
    return [shiftright(name, 40), shiftright(name, 16)]


def quantile_blocks(df: DataFrame, name: str) -> list[Column]:
    """Return block expressions that split ``df`` about evenly by a position column, regardless of its distribution.

    Scans the column once. Returns no blocks if the column is small enough to broadcast.
    """
    positions = df.select(name)
    if fits_broadcast(positions):
        return []
    num_blocks = _block_count(df)
    quantiles = ", ".join(f"{i / num_blocks}D" for i in range(1, num_blocks))
    bounds = positions.selectExpr(
        f"percentile_approx({name}, array({quantiles}), {10 * num_blocks})"
    ).first()[0] or [0]
    step_sizes = ", ".join(
        str(2**power) for power in reversed(range(len(bounds).bit_length()))
    )
    bound_sql = (
        f"get(array({', '.join(f'{bound}L' for bound in bounds)}), passed + leap - 1)"
    )
    bisect_sql = f"aggregate(array({step_sizes}), 0, (passed, leap) -> IF({bound_sql} < {name}, passed + leap, passed))"
    return [expr(f"coalesce({bisect_sql}, 0)")]


def with_preceding_aggregates(
    df: DataFrame,
    *,
    order: Sequence[str],
    blocks: Sequence[Column],
    within: Sequence[str] = (),
    large_in: DataFrame | None = None,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, excluding the current row.

    :param order: the columns to sort by within each group.
    :param blocks: block expressions, from coarse to fine, that are non-decreasing along ``order``. If empty,
        each group is processed in a single task.
    :param within: the grouping columns. Neither these nor the blocks may be null.
    :param large_in: a DataFrame used to measure group sizes, such as the one ``df`` was aggregated from. Only the
        largest groups are then split into blocks, and the rest use a single window. Does not affect the result.
    :param sums: output column names and the expressions to sum; 0 for the first row.
    :param maxima: output column names and the expressions to take the maximum of; null for the first row.
        The maximum of a struct that starts with the ``order`` columns is the previous row.
    :param totals: output column names and the expressions to sum over the whole group.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    aggregates = {
        name: (F.max if name in maxima else F.sum)(name)
        for name in (*sums, *maxima, *totals)
    }
    carry_cols = {name: f"_carried_{name}" for name in aggregates}
    with_carry = {
        **{
            name: expr(f"coalesce({name}, 0) + coalesce({carry_cols[name]}, 0)")
            for name in sums
        },
        **{name: greatest(name, carry_cols[name]) for name in maxima},
        **{name: coalesce(carry_cols[name], name) for name in totals},
    }

    def accumulate(
        values: DataFrame,
        levels: list[str],
        by: Sequence[str],
        is_split: Column | None = None,
    ) -> DataFrame:
        block_window = Window.partitionBy(*within, *levels)
        preceding = block_window.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        window_aggs = {
            name: agg.over(block_window if name in totals else preceding)
            for name, agg in aggregates.items()
        }
        partials = values.withColumns(window_aggs)
        if not levels:
            return partials.withColumns({name: coalesce(name, lit(0)) for name in sums})
        split_rows, how = (
            (values, "inner") if is_split is None else (values.filter(is_split), "left")
        )
        per_block = split_rows.groupBy(*within, *levels).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        carry = accumulate(per_block, levels[:-1], levels[-1:]).withColumnsRenamed(
            carry_cols
        )
        return (
            partials.join(carry, [*within, *levels], how)
            .withColumns(with_carry)
            .drop(*carry_cols.values())
        )

    is_large = None
    if large_in is not None:
        large_groups = _largest_groups(large_in, within).withColumn(
            "_is_large", lit(True)
        )
        # Spark would otherwise infer this filter only for the block totals, preventing reuse of upstream shuffles.
        df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in within))
        df, is_large = df.join(broadcast(large_groups), list(within), "left"), col(
            "_is_large"
        )
        blocks = [when(is_large, block) for block in blocks]
    block_cols = [f"_block_{level}" for level in range(len(blocks))]
    with_blocks = df.withColumns(
        {**sums, **maxima, **totals, **dict(zip(block_cols, blocks))}
    )
    return accumulate(with_blocks, block_cols, order, is_large).drop(
        *block_cols, "_is_large"
    )


def number_rows(
    df: DataFrame, name: str, *, order: Sequence[str], blocks: Sequence[Column]
) -> DataFrame:
    """Number all rows consecutively from 0. See :func:`with_preceding_aggregates` for ``order`` and ``blocks``."""
    return with_preceding_aggregates(
        df, order=order, blocks=blocks, sums={name: lit(1)}
    )


def _block_count(df: DataFrame) -> int:
    return min(_BLOCKS_PER_PARTITION * shuffle_partitions(df), _MAX_BLOCKS)


def _largest_groups(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the keys of up to n largest groups (n <= 2^15). Any other group is small or has under 1/n of the rows."""
    group_sizes = (
        df.groupBy(*within)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > SMALL_GROUP_ROWS)
    )
    return (
        group_sizes.orderBy(desc("_rows"), *within)
        .limit(_block_count(df))
        .drop("_rows")
    )
