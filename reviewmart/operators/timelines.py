"""As-of lookups and time window sums per key, computed without range joins.

Lookup times and history are unioned into one timeline per key and scanned once in order. The timeline is
split into blocks of 2^16 seconds and has one row per second and input, so a hot key cannot overload a task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright, struct

from reviewmart.operators.ordered import with_preceding_aggregates
from reviewmart.operators.unions import union_all

_BLOCK_BITS = 16


def state_as_of(
    lookup_times: DataFrame, states: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the latest state at or before each distinct key and timestamp in ``lookup_times``.

    ``states`` must have one row per key and second. The state columns are null before a key's first state.
    """
    state_cols = [name for name in states.columns if name not in (key, time_col)]
    timeline = union_all(
        [
            states.select(
                key,
                time_col,
                lit(False).alias("is_question"),
                struct(time_col, *state_cols).alias("state"),
            ),
            lookup_times.select(key, time_col)
            .distinct()
            .withColumn("is_question", lit(True)),
        ]
    )
    forward_filled = with_preceding_aggregates(
        timeline,
        within=[key],
        order=[time_col, "is_question"],
        blocks=[shiftright(time_col, _BLOCK_BITS)],
        maxima={"state": col("state")},
    )
    return forward_filled.filter("is_question").select(
        key, time_col, *(f"state.{name}" for name in state_cols)
    )


def forward_window_sums(
    starts: DataFrame,
    amounts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    window_seconds: int,
) -> DataFrame:
    """Sum ``measures`` over the next ``window_seconds`` for each distinct key and timestamp in ``starts``.

    A window includes its start and excludes its end; its sum is the difference between the running sums
    at those boundaries. ``amounts`` must have one row per key and second.
    """
    boundaries = (
        starts.select(*keys, col(time_col).alias("start"))
        .distinct()
        .selectExpr(
            "*",
            f"stack(2, start, -1, start + {window_seconds}, 1) AS ({time_col}, sign)",
        )
    )
    timeline = union_all([boundaries, amounts.select(*keys, time_col, *measures)])
    running_sums = with_preceding_aggregates(
        timeline.withColumn("is_amount", col("sign").isNull()),
        within=keys,
        order=[time_col, "is_amount"],
        blocks=[shiftright(time_col, _BLOCK_BITS)],
        sums={name: col(name) for name in measures},
    )
    windows = running_sums.filter("NOT is_amount").groupBy(
        *keys, col("start").alias(time_col)
    )
    return windows.agg(*(expr(f"sum(sign * {name}) AS {name}") for name in measures))
