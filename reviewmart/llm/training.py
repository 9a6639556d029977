"""Holdout splitting and class-balanced sampling of classifier training data."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

NUM_FOLDS = 5
MAX_CLASSES = 1000

_ROWS_PER_SLOT = 10


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout fold (one in five). Documents with a null id are always held out."""
    return coalesce(crc32(doc_id.cast("string")) % NUM_FOLDS == 0, lit(True))


def class_sizes(examples: DataFrame) -> dict:
    """Return the row count for each ``label``, sorted by label."""
    label_counts = examples.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"a classifier takes at most {MAX_CLASSES} different labels")
    return dict(sorted(map(tuple, label_counts)))


def balanced_sample(
    examples: DataFrame, label_counts: dict, key: str, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` rows per ``label``, deduplicated by ``key``, adding the key's hash as ``draw``.

    Rows are downsampled before any shuffle, and the remaining rows of each class are ranked in many small buckets.
    """
    rates = [
        lit(item)
        for label, count in label_counts.items()
        for item in (label, 2 * max_per_class / count)
    ]
    rate = create_map(*rates)[col("label")] if label_counts else lit(0)
    hashed = examples.withColumn("draw", xxhash64(key))
    sampled = hashed.filter(
        shiftrightunsigned("draw", 11) < rate * 2.0**53
    ).dropDuplicates(["label", "draw"])
    num_buckets = math.ceil(max_per_class / _ROWS_PER_SLOT)
    rank = row_number().over(
        Window.partitionBy("label", pmod("draw", lit(num_buckets))).orderBy("draw")
    )
    return (
        sampled.withColumn("place", rank)
        .filter(col("place") <= max_per_class // num_buckets)
        .drop("place")
    )
