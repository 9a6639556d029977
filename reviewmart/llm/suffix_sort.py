"""Blockwise suffix sorting with a difference cover.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only a sample of the suffixes is
ranked up front: those whose position, modulo the period, is in the cover. For any two positions, some offset
smaller than the period shifts both into the sample. Two suffixes that match on their first period of bytes can
therefore be ordered by one comparison of sample ranks, regardless of the length of their common prefix, and the
suffix array can be built one bucket at a time.
"""

import math
from collections.abc import Iterator

import numpy as np

from reviewmart.llm.spans import sliding_integers, run_start_mask

PERIOD = 31
# A perfect difference cover: every remainder modulo the period is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# The smallest offset that shifts two positions into the sample, indexed by their remainders.
_STEPS_TO_SAMPLE = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class _PartitionRefinement:
    """Sorts items by successive keys, re-sorting only the items that are still tied.

    :ivar order: the items, sorted by the keys applied so far.
    :ivar rank: for each item, the index at which its tie group starts.
    :ivar tied: the items that still share a rank, in sort order.
    """

    def __init__(self, keys: np.ndarray):
        self.order = np.empty(len(keys), np.int64)
        self.rank = np.empty(len(keys), np.int64)
        self.tied = self._places = np.arange(len(keys))
        self._sort(keys)

    def refine(self, keys: np.ndarray) -> None:
        """Break ties using one key of up to 32 bits per item in :attr:`tied`."""
        self._sort(self._tie_starts << 32 | keys)

    def pivots(self) -> np.ndarray:
        """For each item in :attr:`tied`, return the middle item of its tie group."""
        group_starts = np.flatnonzero(run_start_mask(self._tie_starts))
        group_sizes = np.diff(group_starts, append=len(self.tied))
        return np.repeat(self.tied[group_starts + group_sizes // 2], group_sizes)

    def _sort(self, keys: np.ndarray) -> None:
        permutation = np.argsort(keys)
        items = self.tied[permutation]
        is_group_start = run_start_mask(keys[permutation])
        tie_starts = np.maximum.accumulate(self._places * is_group_start)
        self.order[self._places], self.rank[items] = items, tie_starts
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        self.tied, self._places, self._tie_starts = (
            items[still_tied],
            self._places[still_tied],
            tie_starts[still_tied],
        )


class SuffixSorter:
    """Sorts the suffixes of a byte string. A suffix that is a prefix of a longer one sorts first."""

    def __init__(self, text: np.ndarray):
        self._eight_bytes = sliding_integers(text, ">u8", beyond=4 * PERIOD)
        self._four_bytes = sliding_integers(text, ">u4", beyond=4 * PERIOD)
        sample = np.add.outer(
            np.arange(0, len(text) + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        # Prefix doubling works here because a sampled position shifted by whole periods is also sampled.
        ranking = self._by_first_period(sample)
        stride = len(DIFFERENCE_COVER)
        while len(tied := ranking.tied):
            next_rank = len(sample) + ranking.rank.take(tied + stride, mode="clip")
            ranking.refine(
                np.where(tied + stride < len(sample), next_rank, len(sample) - 1 - tied)
            )
            stride *= 2
        self._sample_ranks = ranking.rank.astype(np.int32)

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Suffixes with the same first 8 bytes share a bucket."""
        if not len(positions):
            return
        num_buckets = min(math.ceil(len(positions) / bucket_size), 1 << 16)
        candidates = np.sort(
            self._eight_bytes[positions[:: max(1, bucket_size // 64)]].astype(np.uint64)
        )
        splitters = candidates[
            np.arange(1, num_buckets) * len(candidates) // num_buckets
        ]
        bucket_ids = np.searchsorted(splitters, self._eight_bytes[positions]).astype(
            np.uint16
        )
        for bucket in np.split(
            positions[np.argsort(bucket_ids, kind="stable")],
            np.cumsum(np.bincount(bucket_ids)),
        ):
            if len(bucket):
                yield self._sorted(bucket)

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Check each suffix pair for a common ``length``-byte prefix, which must be in bounds and at least 8 bytes."""
        matching_pairs = np.arange(len(left))
        for offset in [*range(0, length - 8, 8), length - 8]:
            matching_pairs = matching_pairs[
                self._eight_bytes[left[matching_pairs] + offset]
                == self._eight_bytes[right[matching_pairs] + offset]
            ]
        return np.bincount(matching_pairs, minlength=len(left)) > 0

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first period of bytes, then quicksort all remaining tie groups at once by sample rank."""
        ranking = self._by_first_period(positions)
        while len(ranking.tied):
            tied = positions[ranking.tied]
            pivots = positions[ranking.pivots()]
            offsets = _STEPS_TO_SAMPLE[tied % PERIOD, pivots % PERIOD]
            ranking.refine(
                1
                + np.sign(
                    self._sample_rank(tied + offsets)
                    - self._sample_rank(pivots + offsets)
                )
            )
        return positions[ranking.order]

    def _by_first_period(self, positions: np.ndarray) -> _PartitionRefinement:
        ranking = _PartitionRefinement(self._eight_bytes[positions].astype(np.uint64))
        for offset in range(8, PERIOD, 4):
            ranking.refine(self._four_bytes[positions[ranking.tied] + offset])
        return ranking

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(positions, PERIOD)
        return self._sample_ranks[
            periods * len(DIFFERENCE_COVER) + _COVER_INDEX[remainders]
        ]
