"""Reproducible random samples of an exact size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number, xxhash64


def sample_rows(df: DataFrame, key: str, size: int = 10, seed: int = 42) -> DataFrame:
    """Sample ``size`` rows, or all if there are fewer, without replacement; ``draw_no`` numbers them from 1.

    Selects the rows with the lowest seeded hash of their unique ``key``, so the sample does not
    depend on partitioning or row order, and each task emits at most ``size`` rows.
    """
    order = [xxhash64(lit(seed), key), key]
    return (
        df.orderBy(*order)
        .limit(size)
        .withColumn("draw_no", row_number().over(Window.orderBy(*order)))
    )
