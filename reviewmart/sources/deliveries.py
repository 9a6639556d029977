"""Split an archived feed into consecutive deliveries so it can be backfilled in bounded batches."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from reviewmart.schemas import ROW_NO


def split_into_deliveries(feed: DataFrame, num_deliveries: int) -> list[DataFrame]:
    """Split the whole feed into at most ``num_deliveries`` ordered ``row_no`` ranges of roughly equal size."""
    percentiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    quantiles = feed.agg(percentile_approx(ROW_NO, percentiles)).first()[0] or []
    deliveries = []
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(quantiles[:-1])), None]
    ):
        delivery = (
            feed if lower_bound is None else feed.filter(col(ROW_NO) > lower_bound)
        )
        deliveries.append(
            delivery
            if upper_bound is None
            else delivery.filter(col(ROW_NO) <= upper_bound)
        )
    return deliveries
