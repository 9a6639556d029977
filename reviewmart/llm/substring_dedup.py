"""Exact substring deduplication across documents, using suffix arrays built one bucket at a time.

A *window* is the first ``length`` bytes of a suffix. Identical windows are adjacent in a suffix array, so each run
of them identifies the earliest document containing that substring. The suffix array of a corpus is too large for
one task, so suffixes are partitioned such that identical windows land in the same shard:

1. Each window's content determines a shorter *anchor* inside it, its minimiser. Anchors are counted across the
   corpus. A window whose anchor occurs only once cannot be a duplicate and is excluded from the shuffle.
2. Consecutive windows with the same anchor are sent to that anchor's shard as one *fragment* of text. To avoid
   skew, the windows of a hot anchor are instead partitioned individually by their own hash.
3. Each shard sorts its suffixes with :class:`SuffixSorter` and reports which windows of each fragment occur in
   an earlier document. Hashes are used only for partitioning; matches are always decided by comparing bytes.
"""

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reviewmart.llm.blocks import BlockStore
from reviewmart.llm.exchange import Exchange, assign_buckets, concat_replies
from reviewmart.llm.frequencies import count_keys, decode_frequencies
from reviewmart.llm.spans import (
    expand_groups,
    flatten,
    gather_spans,
    hash_spans,
    sliding_integers,
    lengths_to_offsets,
    run_start_mask,
    split,
)
from reviewmart.llm.suffix_sort import SuffixSorter
from reviewmart.llm.tasks import materialize_and_clean_shuffle

# These limit per-task memory and do not affect results.
FRAGMENTS_PER_SHARD = 60_000
COMMON_ANCHOR = 30_000

_ADDED_COLUMNS_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"
_MESSAGE_SCHEMA = "block_id long, bucket long, fragments long, content binary"
_MAX_WINDOWS = 27
_CHUNK_SIZE = 60_000
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def remove_duplicate_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove from each ``text`` every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are treated as UTF-8, and all matches are evaluated against the original input. Adds ``n_bytes``,
    ``n_removed``, ``spans`` (the maximal removed ranges as end-exclusive byte offsets) and ``kept`` (the remaining
    bytes). ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty. Repeats within a document are kept, and rows with the same id are not deduplicated
    against each other. Null ids sort last. Per-task memory grows only with the longest single document.
    """
    if not 8 <= length <= 1000:
        raise ValueError("length must be from 8 to 1000 bytes")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    blocks = BlockStore(docs.drop(*added_schema.names))
    bytes_per_anchor = _windows(length) // 2 + 1
    anchor_counts = count_keys(
        blocks,
        lambda rows: _find_anchor_runs(*flatten(rows["text"]), length)[2],
        bytes_per_anchor,
    )
    exchange = _SuffixSortExchange(
        math.ceil(
            (anchor_counts.agg(F.sum("repeated")).first()[0] or 0) / FRAGMENTS_PER_SHARD
        ),
        length,
    )
    anchor_counts = anchor_counts.drop("repeated")
    skew_threshold = COMMON_ANCHOR

    def build_requests(block_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        return exchange.questions(
            _Fragments(rows, messages, length, exchange.buckets, skew_threshold).parcel,
            block_id,
            0,
        )

    def deduplicate_block(
        block_id: int, rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        is_reply = messages["is_verdict"].to_numpy()
        fragments = _Fragments(
            rows, messages.filter(~is_reply), length, exchange.buckets, skew_threshold
        )
        return _remove_covered_spans(
            rows,
            fragments.covered_bytes(
                exchange.verdicts(fragments.parcel, messages.filter(is_reply))
            ),
        )

    replies = materialize_and_clean_shuffle(
        exchange.replies_to(
            blocks.visit(anchor_counts, build_requests, _MESSAGE_SCHEMA)
        )
    )
    messages = replies.withColumn("is_verdict", lit(True)).unionByName(
        anchor_counts.withColumn("is_verdict", lit(False))
    )
    return blocks.rewrite(messages, deduplicate_block, added_schema)


class _Parcel:
    """A dictionary-encoded batch of fragments. Each distinct fragment is sent once, with its smallest document id.

    A fragment's *duplicate mask* has one bit per window, set if that window also occurs under a smaller id.
    """

    def __init__(
        self,
        dictionary: pa.Array,
        indices: np.ndarray,
        doc_ids: np.ndarray,
        shard_ids: np.ndarray,
    ):
        self.different = dictionary
        self._which = indices
        self._doc_ids = doc_ids
        self.owners = np.full(len(dictionary), _NULL_ID_SENTINEL)
        self.shards = np.empty(len(dictionary), np.int64)
        np.minimum.at(self.owners, indices, doc_ids)
        self.shards[indices] = shard_ids

    @classmethod
    def opened(cls, messages: pa.Table) -> "_Parcel":
        """Deserialize the given messages into a single batch of fragments."""
        decompress = zstandard.ZstdDecompressor().decompress
        parts = []
        for count, payload in zip(
            messages["fragments"].to_pylist(), messages["content"].to_pylist()
        ):
            parts.append(
                np.split(
                    np.frombuffer(decompress(payload), np.uint8),
                    [8 * count, 12 * count, 14 * count],
                )
            )
        doc_ids, shard_ids, lengths, data = map(np.concatenate, zip(*parts))
        encoded = split(
            data, lengths_to_offsets(lengths.view(np.uint16))
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            doc_ids.view(np.int64),
            shard_ids.view(np.uint32),
        )

    def for_each(self, duplicate_masks: np.ndarray, length: int) -> np.ndarray:
        """Expand the distinct fragments' masks to all occurrences. Copies in later documents get every window set."""
        full_masks = (1 << np.diff(flatten(self.different)[1]) - length + 1) - 1
        is_duplicate = self._doc_ids > self.owners[self._which]
        return np.where(
            is_duplicate, full_masks[self._which], duplicate_masks[self._which]
        ).astype(np.uint32)


class _SuffixSortExchange(Exchange):
    """Shuffles fragments to their shards, which sort the suffixes and return duplicate masks."""

    def __init__(self, num_shards: int, length: int):
        super().__init__(num_shards)
        self._length = length

    def questions(self, batch: _Parcel, sender: int, route: int) -> pa.Table:
        """Build compressed requests holding each fragment's document id, remaining route, length and bytes."""
        order = self._sending_order(batch)
        remaining_routes, buckets = np.divmod(batch.shards[order], self.fan_out)
        messages, bounds = self.addressed(sender, route, buckets)
        data, offsets = flatten(batch.different.take(order))
        fields = [
            batch.owners[order],
            remaining_routes.astype(np.uint32),
            np.diff(offsets).astype(np.uint16),
        ]
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(
                b"".join(
                    [
                        *(field[start:end] for field in fields),
                        data[offsets[start] : offsets[end]],
                    ]
                )
            )
            for start, end in zip(bounds, bounds[1:])
        ]
        messages = messages.append_column("fragments", [np.diff(bounds)])
        return messages.append_column("content", pa.array(payloads, pa.binary()))

    def verdicts(self, batch: _Parcel, replies: pa.Table) -> np.ndarray:
        """Decode the replies to :meth:`questions` into a duplicate mask for every fragment in the batch."""
        duplicate_masks = np.empty(len(batch.different), np.uint32)
        duplicate_masks[self._sending_order(batch)] = concat_replies(replies).view(
            np.uint32
        )
        return batch.for_each(duplicate_masks, self._length)

    def answer(self, requests: pa.Table) -> pa.Table:
        batch = _Parcel.opened(requests)
        return _build_replies(
            requests,
            batch.for_each(_find_duplicate_windows(batch, self._length), self._length),
        )

    def ask_on(
        self, requests: pa.Table, sender: int, route: int, num_buckets: int
    ) -> pa.Table:
        return self.questions(_Parcel.opened(requests), sender, route)

    def pass_back(self, requests: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            requests, self.verdicts(_Parcel.opened(requests), replies)
        )

    def _sending_order(self, batch: _Parcel) -> np.ndarray:
        return np.argsort(batch.shards % self.fan_out, kind="stable")


class _Fragments:
    """A block's candidate duplicate fragments, selected using ``anchor_counts``."""

    def __init__(
        self,
        rows: pa.Table,
        anchor_counts: pa.Table,
        length: int,
        num_shards: int,
        skew_threshold: int,
    ):
        text, offsets = flatten(rows["text"])
        starts, window_counts, anchor_hashes = _find_anchor_runs(text, offsets, length)
        frequency = decode_frequencies(anchor_counts)[
            np.unique(anchor_hashes, return_inverse=True)[1]
        ]
        run_idx, window_idx = expand_groups(
            np.where(frequency > skew_threshold, window_counts, frequency > 1)
        )
        is_hot = frequency[run_idx] > skew_threshold
        self._text_bytes, self._length = len(text), length
        self._starts = starts[run_idx] + window_idx
        self._windows = np.where(is_hot, 1, window_counts[run_idx])

        dictionaries = [pa.array([], pa.large_binary())]
        indices = np.empty(len(run_idx), np.int64)
        partition_keys = anchor_hashes[run_idx]
        for chunk_start in range(0, len(run_idx), _CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE)
            encoded = gather_spans(
                text, self._starts[chunk], self._windows[chunk] + length - 1
            ).dictionary_encode()
            indices[chunk] = encoded.indices.to_numpy() + sum(map(len, dictionaries))
            dictionaries.append(encoded.dictionary)
            hot_idx = chunk_start + np.flatnonzero(is_hot[chunk])
            partition_keys[hot_idx] = hash_spans(
                text, self._starts[hot_idx], np.full(len(hot_idx), length)
            )
        row_idx = np.searchsorted(offsets, self._starts, "right") - 1
        doc_ids = (
            rows["doc_id"]
            .cast(pa.int64())
            .fill_null(_NULL_ID_SENTINEL)
            .to_numpy()[row_idx]
        )
        self.parcel = _Parcel(
            pa.concat_arrays(dictionaries),
            indices,
            doc_ids,
            assign_buckets(partition_keys, num_shards),
        )

    def covered_bytes(self, duplicate_masks: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the block's bytes that fall within a duplicate window."""
        is_full_duplicate = duplicate_masks == (1 << self._windows) - 1
        span_ends = np.zeros(self._text_bytes, np.int32)
        span_ends[self._starts[is_full_duplicate]] = (
            self._starts[is_full_duplicate]
            + self._windows[is_full_duplicate]
            + self._length
            - 1
        )
        partial_duplicates = np.flatnonzero(~is_full_duplicate & (duplicate_masks > 0))
        partial_idx, window_idx = np.nonzero(
            duplicate_masks[partial_duplicates, None]
            >> np.arange(_MAX_WINDOWS, dtype=np.uint32)
            & 1
        )
        starts = self._starts[partial_duplicates[partial_idx]] + window_idx
        span_ends[starts] = starts + self._length
        return np.maximum.accumulate(span_ends, out=span_ends) > np.arange(
            self._text_bytes, dtype=np.int32
        )


def _windows(length: int) -> int:
    """Return the number of anchor positions in a window, which is also the maximum number of windows per anchor."""
    return min(_MAX_WINDOWS, length // 2 + 2)


def _find_anchor_runs(
    text: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor hash of each run of windows that share an anchor.

    The anchor starts at the position whose next four bytes have the lowest hash. Ties go to the leftmost position.
    """
    num_positions = _windows(length)
    four_grams = sliding_integers(text, "<u4", beyond=num_positions)
    anchor_positions = np.empty(len(text), np.int32)
    for chunk_start in range(0, len(text), _CHUNK_SIZE):
        # Pack the hash into the high 16 bits and the position into the low 16, so one minimum yields both.
        packed = four_grams[
            chunk_start : min(chunk_start + _CHUNK_SIZE, len(text)) + num_positions - 1
        ] * np.uint32(0x9E3779B1)
        packed = packed & np.uint32(0xFFFF0000) | np.arange(
            len(packed), dtype=np.uint32
        )
        width = 1
        while step := min(width, num_positions - width):
            packed = np.minimum(packed[:-step], packed[step:])
            width = width + step
        anchor_positions[chunk_start : chunk_start + len(packed)] = (
            packed & np.uint32(0xFFFF)
        ) + chunk_start
    doc_idx, offset_from_end = expand_groups(np.minimum(np.diff(offsets), length - 1))
    anchor_positions[offsets[doc_idx + 1] - 1 - offset_from_end] = -1
    starts = np.flatnonzero(run_start_mask(anchor_positions))
    in_bounds = anchor_positions[starts] >= 0
    starts, window_counts = (
        starts[in_bounds],
        np.diff(starts, append=len(text))[in_bounds],
    )
    chunks = np.split(
        anchor_positions[starts], range(_CHUNK_SIZE, len(starts), _CHUNK_SIZE)
    )
    hashes = [
        hash_spans(text, chunk, np.full(len(chunk), length - num_positions + 1))
        for chunk in chunks
    ]
    return starts, window_counts, np.concatenate(hashes)


def _find_duplicate_windows(batch: _Parcel, length: int) -> np.ndarray:
    """Compute duplicate masks for a shard's distinct fragments from runs of equal windows in their suffix array."""
    text, offsets = flatten(batch.different)
    fragment_idx, window_idx = expand_groups(np.diff(offsets))
    window_counts = (np.diff(offsets) - length + 1).astype(np.int32)
    duplicate_masks = np.zeros(len(window_counts), np.int64)
    sorter = SuffixSorter(text)
    for suffixes in sorter.sorted_buckets(
        np.flatnonzero(window_idx < window_counts[fragment_idx])
    ):
        is_run_start = np.append(
            True, ~sorter.share_prefix(suffixes[:-1], suffixes[1:], length)
        )
        doc_ids = batch.owners[fragment_idx[suffixes]]
        duplicates = suffixes[
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
                np.cumsum(is_run_start) - 1
            ]
        ]
        np.add.at(
            duplicate_masks,
            fragment_idx[duplicates],
            np.int64(1) << window_idx[duplicates],
        )
    return duplicate_masks


def _build_replies(requests: pa.Table, duplicate_masks: np.ndarray) -> pa.Table:
    replies = split(
        duplicate_masks, lengths_to_offsets(requests["fragments"].to_numpy())
    ).cast(pa.binary())
    return requests.select(["block_id", "bucket"]).append_column("reply", replies)


def _remove_covered_spans(rows: pa.Table, is_covered: np.ndarray) -> pa.Table:
    text, offsets = flatten(rows["text"])
    is_boundary = np.append(run_start_mask(is_covered), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1][is_covered[boundaries[:-1]]]
    ends = boundaries[1:][is_covered[boundaries[:-1]]]
    span_offsets = np.searchsorted(starts, offsets)
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    added_columns = {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "kept": split(text[~is_covered], offsets - cumulative_removed).cast(
            pa.binary()
        ),
    }
    return pa.table(
        [*rows.columns, *added_columns.values()], [*rows.column_names, *added_columns]
    )
