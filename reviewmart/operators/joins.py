"""Skew-tolerant joins from a large DataFrame to lookup tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from reviewmart.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. Affects performance only.
HOT_KEY_SAMPLE = 0.01
MAX_SALTS = 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``: the source file size, scaled for column pruning."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's broadcast threshold, which is negative if broadcasting is disabled."""
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is within the session's broadcast threshold."""
    return estimated_bytes(table) <= broadcast_threshold(table)


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a derived table that looks too large to broadcast, since estimates ignore filters and grouping."""
    return table if fits_broadcast(table) else materialize(table)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_hash_sql(rows: DataFrame, on: Sequence[str]) -> str:
    """Build SQL for a 64-bit join key hash, casting to the types in ``rows`` so both sides hash identically."""
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'CAST({name} AS {dtypes[name]})' for name in on)})"


class _KeySalting:
    """Salts hot keys to spread their rows across join tasks, replicating only those keys in the lookup table.

    Uses the top n keys and n salts, where n is the number of shuffle partitions capped at ``MAX_SALTS``.
    Based on the sample, no unsalted key then has more than 1/n of the rows.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], spread_by: str):
        self._spread_by = spread_by
        self._salts = min(shuffle_partitions(rows), MAX_SALTS)
        self._is_hot = (
            None if fits_broadcast(rows) else _hot_key_predicate(rows, on, self._salts)
        )
        self.on = [*on, "_salt"] if self._is_hot else list(on)

    def spread(self, rows: DataFrame) -> DataFrame:
        salt_sql = (
            f"IF({self._is_hot}, pmod(hash({self._spread_by}), {self._salts}), 0)"
        )
        return rows.withColumn("_salt", expr(salt_sql)) if self._is_hot else rows

    def replicate(self, table: DataFrame) -> DataFrame:
        explode_salts_sql = (
            f"explode(sequence(0, IF({self._is_hot}, {self._salts - 1}, 0)))"
        )
        return (
            table.withColumn("_salt", expr(explode_salts_sql))
            if self._is_hot
            else table
        )


def _hot_key_predicate(rows: DataFrame, on: Sequence[str], count: int) -> str | None:
    """Return a SQL predicate matching the ``count`` most frequent keys in a sample, or None if no key repeats."""
    hash_sql = key_hash_sql(rows, on)
    key_counts = (
        rows.selectExpr(f"{hash_sql} AS key")
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = key_counts.filter("count > 1").orderBy(desc("count")).take(count)
    return (
        f"{hash_sql} IN ({', '.join(f'{row.key}L' for row in hot_keys)})"
        if hot_keys
        else None
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    stored: bool = False,
) -> DataFrame:
    """Join ``rows`` to a single lookup table. See :func:`join_lookup_tables`."""
    return join_lookup_tables(
        rows, [(table, on)], how, spread_by=spread_by, stored=stored
    )


def join_lookup_tables(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
    *,
    spread_by: str,
    stored: bool = False,
) -> DataFrame:
    """Join ``rows`` to each lookup table on the given columns of ``rows``, with the same result as plain joins.

    Tables within the session's broadcast threshold are broadcast. Larger tables use a shuffle join
    with hot keys salted.

    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    :param spread_by: the column to derive the salt from. It should vary among rows with the same join key.
    :param stored: whether ``rows`` is cheap to read twice; if not, it is materialized first when needed.
    """
    broadcast_flags = [fits_broadcast(table) for table, _ in tables]
    if not all(broadcast_flags) and not stored:
        rows = materialize(rows)
    joined = rows
    for (table, on), can_broadcast in zip(tables, broadcast_flags):
        if can_broadcast:
            joined = joined.join(broadcast(table), list(on), how)
        else:
            salting = _KeySalting(rows, on, spread_by)
            joined = (
                salting.spread(joined)
                .join(salting.replicate(table), salting.on, how)
                .drop("_salt")
            )
    return joined


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the materialized ``rows`` to a given table, for reuse across iterations.

    If ``rows`` is too large to broadcast, it is salted, repartitioned and sorted once, then cached until
    the context exits. Partitions lost to executor failure are recomputed from the materialized rows.
    """
    if fits_broadcast(rows):
        yield lambda table: rows.join(table, list(on))
        return
    salting = _KeySalting(rows, on, spread_by)
    salted = (
        salting.spread(rows)
        .repartition(shuffle_partitions(rows), *salting.on)
        .sortWithinPartitions(*salting.on)
    )
    salted.persist()
    try:
        yield lambda table: salted.join(salting.replicate(table), salting.on).drop(
            "_salt"
        )
    finally:
        salted.unpersist()
