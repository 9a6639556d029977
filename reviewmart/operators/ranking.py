"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    top_n: int,
    with_ties: bool = False,
) -> DataFrame:
    """Return the ``top_n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the window group limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    rank = (F.rank() if with_ties else row_number()).over(
        Window.partitionBy(*group_cols).orderBy(*order)
    )
    return df.withColumn("place", rank).filter(f"place <= {top_n}")
