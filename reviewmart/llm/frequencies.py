"""Corpus-wide frequencies of each block's shingles or substrings, keyed by 64-bit hash."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewmart.llm.blocks import BlockStore
from reviewmart.llm.exchange import Exchange, assign_buckets, concat_replies
from reviewmart.llm.spans import ODD_MULTIPLIER, flatten, run_start_mask, split
from reviewmart.llm.tasks import materialize_and_clean_shuffle

# Bounds per-task memory; does not affect results.
KEYS_PER_BUCKET = 1 << 20

_STEPS_PER_DOUBLING = 6


def count_keys(
    blocks: BlockStore,
    extract_keys: Callable[[pa.Table], np.ndarray],
    bytes_per_key: int,
) -> DataFrame:
    """Count keys across the corpus and return materialized per-block replies for :func:`decode_frequencies`.

    The ``repeated`` column is the number of keys in a reply that occur more than once.

    :param bytes_per_key: approximate bytes of text per key, used to choose the number of buckets.
    """
    exchange = _KeyCountExchange(
        math.ceil(blocks.text_bytes / bytes_per_key / KEYS_PER_BUCKET)
    )

    def build_requests(block_id: int, rows: pa.Table) -> pa.Table:
        return exchange.questions(
            *np.unique(extract_keys(rows), return_counts=True),
            block_id,
            0,
            exchange.buckets,
        )

    requests = blocks.scan(
        build_requests, "block_id long, bucket long, tags binary, steps binary"
    )
    return materialize_and_clean_shuffle(exchange.replies_to(requests))


def decode_frequencies(replies: pa.Table) -> np.ndarray:
    """Return the corpus frequency of each distinct key in a block, in key order.

    Frequencies are approximate: each is quantised to one byte on a log scale, and a key is identified only by its
    bucket and 32 more bits. They are still consistent across blocks, and 1 always means the key occurs exactly once.
    """
    return _dequantise_counts(concat_replies(replies))


class _KeyCountExchange(Exchange):
    """An exchange in which each sender submits its local count per key and receives the global count."""

    reply_schema = f"{Exchange.reply_schema}, repeated long"

    def questions(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        sender: int,
        route: int,
        buckets: int,
    ) -> pa.Table:
        messages, offsets = self.addressed(
            sender, route, assign_buckets(keys, min(buckets, self.fan_out))
        )
        # A relay needs the full key, remixed to give upper 32 bits that have not been used for routing yet.
        tags = (
            keys.astype(np.uint32) if buckets <= self.fan_out else keys * ODD_MULTIPLIER
        )
        for name, values in (("tags", tags), ("steps", _quantise_counts(counts))):
            messages = messages.append_column(
                name, split(values, offsets).cast(pa.binary())
            )
        return messages

    def answer(self, requests: pa.Table) -> pa.Table:
        quantised_counts = flatten(requests["steps"])[0]
        tags = flatten(requests["tags"])[0].view(np.uint32).astype(np.uint64)
        # Sorting the tag and index packed into one integer is several times faster than an argsort.
        packed = np.sort(tags << np.uint64(32) | np.arange(len(tags), dtype=np.uint64))
        order = packed.astype(np.uint32)
        key_indices = np.cumsum(run_start_mask(packed >> np.uint64(32))) - 1
        totals = np.empty_like(quantised_counts)
        totals[order] = _quantise_counts(
            np.bincount(key_indices, _dequantise_counts(quantised_counts[order]))
        )[key_indices]
        return _build_replies(requests, totals)

    def ask_on(
        self, requests: pa.Table, sender: int, route: int, buckets: int
    ) -> pa.Table:
        keys, key_indices = _deduplicate_keys(requests)
        return self.questions(
            keys,
            np.bincount(key_indices, _dequantise_counts(flatten(requests["steps"])[0])),
            sender,
            route,
            buckets,
        )

    def pass_back(self, requests: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            requests, concat_replies(replies)[_deduplicate_keys(requests)[1]]
        )


def _deduplicate_keys(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(flatten(requests["tags"])[0].view(np.uint64), return_inverse=True)


def _build_replies(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = flatten(requests["steps"])[1]
    replies = requests.select(["block_id", "bucket"]).append_column(
        "reply", split(totals, offsets).cast(pa.binary())
    )
    return replies.append_column(
        "repeated", [np.add.reduceat(totals > 0, offsets[:-1], dtype=np.int64)]
    )


def _quantise_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(np.log2(counts) * _STEPS_PER_DOUBLING), 255).astype(
        np.uint8
    )


def _dequantise_counts(quantised_counts: np.ndarray) -> np.ndarray:
    return np.rint(np.exp2(np.arange(256) / _STEPS_PER_DOUBLING)).astype(np.int64)[
        quantised_counts
    ]
