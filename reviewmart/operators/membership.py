"""Semi and anti joins between an incoming batch and a much larger history table, using data skipping.

The history is stored sorted by its first key column, an integer. The batch's values in that column are covered
by a few ranges that are pushed down to the Parquet scan, which skips all files, row groups and pages between them.
With a different key, or a batch scattered across the whole history, all keys are scanned. Even then few are
shuffled: key sets too large to broadcast are hashed into a bounded-size bitmap that prefilters the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, shiftright
from pyspark.sql.types import IntegralType

from reviewmart.operators.joins import broadcast_threshold, fits_broadcast, key_hash_sql
from reviewmart.sources.scratch import materialize

# Using fewer ranges or buckets only makes the range filter less selective.
MOST_RANGES = 64
_CELL_BITS = 14
_BYTES_PER_BITMAP_ROW = 16


def prefilter_history(history: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Filter ``history`` to rows whose ``name`` value is in ``batch``, without a join. May keep false positives."""
    if not isinstance(history.schema[name].dataType, IntegralType) or fits_broadcast(
        history
    ):
        return history
    predicates = [
        f"{name} >= {low}L AND {name} <= {high}L"
        for low, high in covering_ranges(batch, name)
    ]
    return history.filter(" OR ".join(predicates) or "false")


def filter_matching_keys(
    history: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``history`` whose key is in ``batch``. Keys in ``batch`` must be unique."""
    df = prefilter_history(history, batch, on[0])
    keys = batch.select(*on)
    return (_prefilter_by_keys(df, keys) if _should_prefilter(df, keys) else df).join(
        keys, list(on), "left_semi"
    )


def filter_new_keys(
    batch: DataFrame, history: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history``. Keys in ``batch`` must be unique."""
    existing_keys = history.select(*on)
    if not fits_broadcast(existing_keys):
        existing_keys = filter_matching_keys(existing_keys, batch, on)
        if not fits_broadcast(batch.select(*on)):
            # Materializing lets Spark see when few keys match, so it can avoid shuffling the batch's full rows.
            existing_keys = materialize(existing_keys)
            if _should_prefilter(batch, existing_keys):
                false_positives = _prefilter_by_keys(batch, existing_keys).join(
                    existing_keys, list(on), "left_anti"
                )
                return false_positives.unionByName(
                    _prefilter_by_keys(batch, existing_keys, "left_anti")
                )
    return batch.join(existing_keys, list(on), "left_anti")


def covering_ranges(df: DataFrame, name: str) -> list[tuple[int, int]]:
    """Return up to :data:`MOST_RANGES` closed ranges covering all values of a column, split at its widest gaps."""
    min_max = [F.min(name), F.max(name)]
    low, high = df.agg(*min_max).first()
    if low is None:
        return []
    bucket_id = shiftright(
        col(name).cast("bigint"), max((high - low).bit_length() - _CELL_BITS, 0)
    )
    buckets = sorted(
        row[1:]
        for row in df.filter(col(name).isNotNull())
        .groupBy(bucket_id)
        .agg(*min_max)
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    splits = sorted(indices_by_gap[: MOST_RANGES - 1])
    return [
        (buckets[start][0], buckets[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(buckets)])
    ]


def _should_prefilter(df: DataFrame, keys: DataFrame) -> bool:
    can_use_bitmap = broadcast_threshold(keys) >= _BYTES_PER_BITMAP_ROW and set(
        keys.dtypes
    ) <= set(df.dtypes)
    return can_use_bitmap and not fits_broadcast(keys) and not fits_broadcast(df)


def _prefilter_by_keys(
    df: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows matching ``keys``, plus false positives, without shuffling ``df``. ``left_anti`` keeps the rest."""
    num_words = broadcast_threshold(keys) // _BYTES_PER_BITMAP_ROW
    hash_sql = key_hash_sql(df, keys.columns)
    word_index = f"pmod(shiftright({hash_sql}, 6), {num_words})"
    bit_mask = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        broadcast(bitmap),
        expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0"),
        how,
    )
