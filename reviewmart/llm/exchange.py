"""Batched request-reply exchange between blocks and hash buckets.

One row per shingle or substring, tagged with its source document, would be many times the size of the text.
Instead, a block sends one message of packed requests to each bucket, and the bucket replies in request order.
The block recomputes its requests when the replies arrive, so neither direction carries source positions.

A large corpus needs so many buckets that each message would hold a single request, and a hot key requested by all
blocks would overload its bucket. Above :data:`FAN_OUT` buckets, messages therefore go through relays. A relay merges
the requests of a few thousand senders and forwards them as a block would, so each hop multiplies the number of
reachable buckets by the fan-out.

Requests and replies carry the requester's ``block_id`` and a ``bucket``; replies also carry a binary ``reply`` payload.
"""

import math
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reviewmart.llm.spans import flatten, run_start_mask

# Maximum number of messages per sender; does not affect results.
FAN_OUT = 4096


class Exchange(ABC):
    """Base class for one type of request, partitioned across ``num_buckets`` tasks."""

    reply_schema = "block_id long, bucket long, reply binary"

    def __init__(self, num_buckets: int):
        self.buckets = max(num_buckets, 1)
        self.fan_out = FAN_OUT

    @abstractmethod
    def answer(self, requests: pa.Table) -> pa.Table:
        """Return the replies to all messages sent to one bucket."""

    @abstractmethod
    def ask_on(
        self, requests: pa.Table, sender: int, route: int, num_buckets: int
    ) -> pa.Table:
        """Build a relay's outgoing messages, partitioning requests received via ``route`` across ``num_buckets``."""

    @abstractmethod
    def pass_back(self, requests: pa.Table, replies: pa.Table) -> pa.Table:
        """Build a relay's replies to its incoming requests from the downstream replies."""

    def replies_to(
        self, requests: DataFrame, num_buckets: int | None = None
    ) -> DataFrame:
        """Route requests to their buckets, through relays as needed, and return the replies."""
        num_relays = math.ceil((num_buckets or self.buckets) / self.fan_out)
        if num_relays == 1:
            return requests.groupBy("bucket").applyInArrow(
                lambda group: self.answer(group), self.reply_schema
            )

        def forward(group: pa.Table) -> pa.Table:
            return self.ask_on(
                group, group["relay"][0].as_py(), group["bucket"][0].as_py(), num_relays
            )

        relay_id = expr(
            f"bucket * {num_relays} + pmod(xxhash64(block_id), {num_relays})"
        )
        by_relay = requests.withColumn("relay", relay_id).groupBy("relay")
        replies = self.replies_to(
            by_relay.applyInArrow(forward, requests.schema), num_relays
        ).groupBy("block_id")
        return by_relay.cogroup(replies).applyInArrow(
            lambda req, reply: self.pass_back(req, reply), self.reply_schema
        )

    def addressed(
        self, sender: int, route: int, sorted_buckets: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        """Return the ``block_id`` and ``bucket`` of a sender's messages, and the offsets delimiting their requests."""
        starts = np.flatnonzero(run_start_mask(sorted_buckets))
        addresses = {
            "block_id": np.full(len(starts), sender),
            "bucket": route * self.fan_out + sorted_buckets[starts],
        }
        return pa.table(addresses), np.append(starts, len(sorted_buckets))


def concat_replies(replies: pa.Table) -> np.ndarray:
    """Concatenate the bytes of all replies to one sender, in request order."""
    return flatten(replies.sort_by("bucket")["reply"])[0]


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to a bucket by its upper 32 bits, so that sorted keys yield sorted buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int64
    )
