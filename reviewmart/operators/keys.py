"""Dense surrogate keys in order of first appearance.

IDs do not depend on partitioning. Members are numbered in blocks based on the distribution of ``row_no``,
so numbering runs in a single task only if that column is small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from reviewmart.operators.membership import filter_new_keys
from reviewmart.operators.ordered import number_rows, quantile_blocks
from reviewmart.schemas import ROW_NO

POSITION = "position"


@dataclass(frozen=True)
class DimensionMembers:
    """The distinct values of a natural ``key``, with any attributes, before surrogate keys are assigned.

    ``rows`` records each member's first occurrence: its ``row_no`` and, if a source row can contain
    several members, its ``position``.
    """

    rows: DataFrame
    key: Sequence[str]


def first_occurrences(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return each distinct key with its lowest ``row_no``."""
    return df.groupBy(*key_cols).agg(expr(f"min({ROW_NO}) AS {ROW_NO}"))


def assign_surrogate_keys(
    members: DimensionMembers,
    existing: DataFrame | None = None,
    *,
    blocks: Sequence[Column] | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Return members missing from the ``existing`` dimension, with IDs that follow its maximum or start at 1.

    :param blocks: the :func:`quantile_blocks` of the members' source rows, if those are cheaper to read.
    :param last_id: the current maximum ID, if it is known without a scan or ``existing`` is only part of the dimension.
    """
    df, columns = members.rows, members.rows.columns
    if blocks is None:
        blocks = quantile_blocks(df, ROW_NO)
    if last_id is None and existing is not None:
        first_id = existing.selectExpr("coalesce(max(id), 0) + 1").scalar()
    else:
        first_id = lit((last_id or 0) + 1)
    order = [name for name in (ROW_NO, POSITION) if name in columns]
    new_members = df if existing is None else filter_new_keys(df, existing, members.key)
    numbered = number_rows(new_members, "_place", order=order, blocks=blocks)
    return numbered.select(
        (col("_place") + first_id).alias("id"),
        *(name for name in columns if name not in order),
    )
