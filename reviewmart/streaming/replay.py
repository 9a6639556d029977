"""Replay archived feeds through a streaming job to backfill a new result or rebuild a lost one."""

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reviewmart.operators.joins import estimated_bytes, shuffle_partitions
from reviewmart.schemas import Fields
from reviewmart.sources.deliveries import split_into_deliveries
from reviewmart.sources.scratch import scratch_path
from reviewmart.streaming.feeds import read_feed, start

DELIVERIES = 3
_FEED_BYTES_PER_STATE_PARTITION = 4 * 1024 * 1024


def replay(
    job: Callable[..., DataStreamWriter],
    feeds: Sequence[tuple[DataFrame, Fields]],
    num_deliveries: int = DELIVERIES,
) -> None:
    """Write the feeds unchanged to landing directories in consecutive deliveries, running the job after each.

    The job receives one stream per feed. Each run resumes from the checkpoint and processes all available data.
    """
    first_feed = feeds[0][0]
    spark = first_feed.sparkSession
    landing_dirs = [scratch_path(spark, "landing") for _ in feeds]
    estimated_partitions = (
        sum(estimated_bytes(df) for df, _ in feeds) // _FEED_BYTES_PER_STATE_PARTITION
        + 2
    )
    state_partitions = min(estimated_partitions, shuffle_partitions(first_feed))
    for index, deliveries in enumerate(
        zip_longest(*(split_into_deliveries(df, num_deliveries) for df, _ in feeds))
    ):
        for landing_dir, delivery in zip(landing_dirs, deliveries):
            if delivery is not None:
                delivery.write.parquet(f"{landing_dir}/delivery-{index}")
        streams = [
            read_feed(spark, landing_dir, fields)
            for landing_dir, (_, fields) in zip(landing_dirs, feeds)
        ]
        start(
            spark, job(*streams), state_partitions=state_partitions
        ).awaitTermination()
