"""Clustering of authors by taste, using a multinomial mixture model fitted with expectation maximisation (EM).

Each cluster is a distribution over all games. An author's cluster memberships are computed from their likes using
leave-one-out counts, so a rare game does not pin the only author who likes it to their current cluster. Each
iteration is linear in the number of likes; no game pairs or author pairs are generated.

A per-cluster vector is much larger than a like, so likes are never shuffled with those vectors. Each game has one
home shard, and most authors are assigned to the shard of their rarest game. Authors stay cached there with their
likes and memberships, in small blocks that a task processes one at a time. In each iteration, a shard sends one
partial sum per game owned by another shard, however many of its blocks contain that game, and receives the total.

``interactions`` are materialized, distinct ``author`` and ``game`` pairs; ``games`` has each game's ``share`` of them.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    pmod,
    struct,
    when,
    xxhash64,
)

from reviewmart.operators.joins import lookup
from reviewmart.session import add_library_to_worker_path
from reviewmart.sources.scratch import materialize

# Each cluster's distribution is smoothed with this many pseudo-likes, distributed by overall game popularity.
PRIOR_LIKES = 100
# An author's total weight is capped at this many likes. A single like carries no taste signal and gets zero weight.
_FULL_WEIGHT_LIKES = 10

# These bound task memory and row size, and do not affect results.
LIKES_PER_SHARD = 1 << 22
LIKES_PER_BLOCK = 1 << 14
GAMES_PER_HOME = 1 << 13
_PARTITIONS_PER_SHARD = 16
# To avoid skew, an author is co-located with their rarest game only if both the author and the game have few likes.
_LOW_LIKE_COUNT_THRESHOLD = 16
_LOW_FANS_PER_SHARD_THRESHOLD = 8


def fit_taste_clusters(
    interactions: DataFrame, games: DataFrame, groups: int, passes: int
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Fit ``groups`` taste clusters in ``passes`` EM iterations.

    Clusters are initialised by assigning games round-robin by their ``position`` in the popularity ranking.

    Returns ``interactions`` with each author's number of ``likes`` and most likely ``taste``, each ``game`` with
    its per-cluster ``counts``, and the total count of each cluster.
    """
    spark = interactions.sparkSession
    add_library_to_worker_path(spark)
    num_likes = interactions.count()
    shards = max(
        math.ceil(num_likes / LIKES_PER_SHARD), spark.sparkContext.defaultParallelism
    )
    blocks = _build_initial_blocks(
        _assign_shards(interactions, games, num_likes, shards), groups, shards
    )
    cached_rdds = []
    try:
        for remaining_passes in reversed(range(passes + 1)):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            partial_counts = _shuffle_messages(
                blocks.mapPartitions(
                    partial(_emit_partial_counts, shards), preservesPartitioning=True
                ),
                shards,
            )
            count_blocks = partial_counts.groupByKey(shards).flatMapValues(
                _merge_partial_counts
            )
            cached_rdds.append(count_blocks.persist(StorageLevel.MEMORY_AND_DISK))
            totals = (
                np.zeros(groups)
                + count_blocks.values()
                .map(lambda count_block: count_block.counts.sum(axis=1))
                .sum()
            )
            while cached_rdds[0] is not blocks:
                cached_rdds.pop(0).unpersist()
            if remaining_passes:
                replies = _shuffle_messages(
                    count_blocks.mapPartitions(
                        _emit_merged_counts, preservesPartitioning=True
                    ),
                    shards,
                )
                blocks = replies.union(blocks).mapPartitions(
                    partial(_refit_blocks, totals), preservesPartitioning=True
                )
        dtypes = dict(interactions.dtypes)
        likes_schema = f"author array<{dtypes['author']}>, game array<{dtypes['game']}>, likes array<long>, taste array<int>"
        clustered_likes = spark.createDataFrame(
            blocks.values().flatMap(_Block.rows), likes_schema, verifySchema=False
        )
        counts_schema = f"game {dtypes['game']}, share double, counts array<double>"
        counts = spark.createDataFrame(
            count_blocks.values().flatMap(_GameCountBlock.rows),
            counts_schema,
            verifySchema=False,
        )
        return (
            materialize(
                clustered_likes.select(inline(arrays_zip(*clustered_likes.columns)))
            ),
            materialize(counts),
            totals.tolist(),
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


@dataclass(frozen=True)
class _Block:
    """A batch of authors with all their likes, each like stored as indices into ``authors`` and ``games``.

    ``listed`` is the number of distinct games in the shard. They are ordered by count block id (``homes``), and
    ``slots`` are this block's indices into that list. ``own`` is the weight that each like contributes to a
    cluster, indexed by cluster and author.
    """

    authors: np.ndarray
    likes: np.ndarray
    games: np.ndarray
    shares: np.ndarray
    homes: np.ndarray
    slots: np.ndarray
    listed: int
    author_at: np.ndarray
    game_at: np.ndarray
    own: np.ndarray | None = None
    tastes: np.ndarray | None = None

    def with_odds(self, odds: np.ndarray) -> "_Block":
        weight = np.minimum(1, _FULL_WEIGHT_LIKES / self.likes) * (self.likes > 1)
        return replace(
            self, own=odds * (weight / odds.sum(axis=0)), tastes=odds.argmax(axis=0)
        )

    def refitted(self, counts: np.ndarray, totals: np.ndarray) -> "_Block":
        """Return a copy with cluster memberships recomputed from the ``counts`` of the shard's games (the E-step)."""
        prior = PRIOR_LIKES * self.shares[self.game_at]
        log_odds = np.empty_like(self.own)
        for cluster, (weights, total) in enumerate(zip(self.own, totals)):
            leave_one_out_counts = (
                counts[cluster][self.slots][self.game_at] - weights[self.author_at]
            )
            log_count_sums = np.bincount(
                self.author_at, np.log(np.maximum(leave_one_out_counts, 0) + prior)
            )
            log_odds[cluster] = (
                log_count_sums
                - self.likes * math.log(total + PRIOR_LIKES)
                + math.log(total + 1)
            )
        log_odds -= log_odds.max(axis=0)
        return self.with_odds(np.exp(log_odds, out=log_odds))

    def rows(self) -> Iterator[tuple]:
        for start in range(0, len(self.author_at), LIKES_PER_BLOCK):
            author_idx, game_idx = (
                indices[start : start + LIKES_PER_BLOCK]
                for indices in (self.author_at, self.game_at)
            )
            columns = (
                self.authors[author_idx],
                self.games[game_idx],
                self.likes[author_idx],
                self.tastes[author_idx],
            )
            yield tuple(column.tolist() for column in columns)


@dataclass(frozen=True)
class _GameCountBlock:
    """A batch of games aggregated on their home shard, with their per-cluster ``counts``.

    ``asked`` maps each sending shard to the indices of the games that it sent.
    """

    number: int
    games: np.ndarray
    shares: np.ndarray
    counts: np.ndarray
    asked: dict[int, np.ndarray]

    def rows(self) -> Iterator[tuple]:
        return zip(
            self.games.tolist(),
            self.shares.tolist(),
            (column.tolist() for column in self.counts.T),
        )


def _assign_shards(
    interactions: DataFrame, games: DataFrame, size: int, shards: int
) -> DataFrame:
    """Join ``interactions`` (``size`` rows) to ``games``, repartition by ``part`` and add each author's ``shard``."""
    likes = lookup(
        interactions.filter("author IS NOT NULL"),
        games,
        ["game"],
        spread_by="author",
        stored=True,
    )
    partitioned = likes.withColumn(
        "part", pmod(xxhash64("author"), shards * _PARTITIONS_PER_SHARD)
    ).repartition("part")
    author_window = Window.partitionBy("part", "author")
    rarest_game_likes = F.min("share").over(author_window) * size
    should_colocate = (count("*").over(author_window) <= _LOW_LIKE_COUNT_THRESHOLD) & (
        rarest_game_likes <= shards * _LOW_FANS_PER_SHARD_THRESHOLD
    )
    shard_key = when(should_colocate, F.max("position").over(author_window)).otherwise(
        col("part")
    )
    return partitioned.withColumn("shard", shard_key % shards)


def _build_initial_blocks(sharded_likes: DataFrame, groups: int, shards: int) -> RDD:
    """Build an RDD of ``(shard, block)`` pairs with initial cluster memberships, partitioned by shard."""

    def to_keyed_arrays(row: Row) -> tuple:
        return row.shard, [np.array(row[name]) for name in column_names]

    def build_shard_blocks(chunks: Iterable[list]) -> Iterator[_Block]:
        author_ids, game_ids, shares, positions = map(np.concatenate, zip(*chunks))
        count_block_ids = (
            positions // (shards * games_per_count_block) * shards + positions % shards
        )
        order = np.lexsort((game_ids, count_block_ids))
        is_first = _run_start_mask(game_ids[order])
        like_slots = np.empty(len(game_ids), np.int32)
        like_slots[order] = np.cumsum(is_first) - 1
        game_columns = [
            column[order[is_first]] for column in (game_ids, shares, count_block_ids)
        ]
        for batch_idx in _batch_indices_by_author(
            author_ids, like_slots, likes_per_block
        ):
            authors, author_idx, like_counts = np.unique(
                author_ids[batch_idx], return_inverse=True, return_counts=True
            )
            slots, game_idx = np.unique(like_slots[batch_idx], return_inverse=True)
            columns = (column[slots] for column in game_columns)
            block = _Block(
                authors,
                like_counts,
                *columns,
                slots,
                len(game_columns[0]),
                author_idx,
                game_idx,
            )
            odds = np.bincount(
                positions[batch_idx] % groups * len(authors) + author_idx,
                minlength=groups * len(authors),
            )
            yield block.with_odds(odds.reshape(groups, -1))

    column_names = ("author", "game", "share", "position")
    likes_per_block = LIKES_PER_BLOCK
    games_per_count_block = GAMES_PER_HOME
    grouped = sharded_likes.groupBy("part", "shard").agg(
        collect_list(struct(*column_names)).alias("likes")
    )
    like_arrays = grouped.select("shard", *(f"likes.{name}" for name in column_names))
    return (
        like_arrays.rdd.map(to_keyed_arrays)
        .groupByKey(shards)
        .flatMapValues(build_shard_blocks)
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _batch_indices_by_author(
    author_ids: np.ndarray, game_slots: np.ndarray, size: int
) -> list[np.ndarray]:
    """Split the indices of all likes into batches of about ``size``, keeping each author in a single batch.

    Batching is independent of input order. Authors with a single like are grouped together: they have zero weight
    in every cluster, and runs of zeros compress well.
    """
    _, author_idx, like_counts = np.unique(
        author_ids, return_inverse=True, return_counts=True
    )
    order = np.lexsort((game_slots, author_ids, like_counts[author_idx] > 1))
    author_starts = np.flatnonzero(_run_start_mask(author_ids[order]))
    return np.split(order, author_starts[_run_start_mask(author_starts // size)][1:])


def _shuffle_messages(messages: RDD, shards: int) -> RDD:
    """Route each ``(sender, (receiver, payload))`` to the receiver's partition as ``(receiver, (sender, payload))``.

    ``messages`` are partitioned by sender, so messages from a shard to itself skip the shuffle.
    """
    local_messages = messages.filter(lambda message: message[0] == message[1][0])
    remote_messages = messages.filter(lambda message: message[0] != message[1][0])
    return local_messages.union(
        remote_messages.map(
            lambda message: (message[1][0], (message[0], message[1][1]))
        ).partitionBy(shards)
    )


def _emit_partial_counts(shards: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Pre-aggregate each shard and emit one message per count block, with games, shares and partial counts."""
    for shard, shard_blocks in groupby(blocks, itemgetter(0)):
        partial_counts = None
        for _, block in shard_blocks:
            if partial_counts is None:
                games, shares, count_block_ids = (
                    np.empty(block.listed, dtype)
                    for dtype in (block.games.dtype, float, int)
                )
                partial_counts = np.zeros((len(block.own), block.listed))
            games[block.slots], shares[block.slots], count_block_ids[block.slots] = (
                block.games,
                block.shares,
                block.homes,
            )
            for cluster, weights in enumerate(block.own):
                partial_counts[cluster][block.slots] += np.bincount(
                    block.game_at, weights[block.author_at]
                )
        for count_block_id, start, size in zip(
            *np.unique(count_block_ids, return_index=True, return_counts=True)
        ):
            game_slice = slice(start, start + size)
            yield shard, (
                int(count_block_id) % shards,
                (
                    int(count_block_id),
                    games[game_slice],
                    shares[game_slice],
                    partial_counts[:, game_slice],
                ),
            )


def _merge_partial_counts(messages: Iterable[tuple]) -> Iterator[_GameCountBlock]:
    """Merge a shard's incoming partial counts into count blocks, summing in sender order for deterministic results."""
    payloads_by_block = defaultdict(list)
    for sender, (count_block_id, *payload) in sorted(messages, key=itemgetter(0)):
        payloads_by_block[count_block_id].append((sender, *payload))
    for count_block_id, received in payloads_by_block.items():
        games = np.unique(
            np.concatenate([sender_games for _, sender_games, _, _ in received])
        )
        count_block = _GameCountBlock(
            count_block_id,
            games,
            np.zeros(len(games)),
            np.zeros((len(received[0][-1]), len(games))),
            {},
        )
        for sender, sender_games, shares, partial_counts in received:
            game_idx = count_block.asked[sender] = np.searchsorted(games, sender_games)
            count_block.shares[game_idx] = shares
            count_block.counts[:, game_idx] += partial_counts
        yield count_block


def _emit_merged_counts(homes: Iterable[tuple]) -> Iterator[tuple]:
    for shard, count_block in homes:
        for sender, game_idx in count_block.asked.items():
            yield shard, (
                sender,
                (count_block.number, count_block.counts.take(game_idx, axis=1)),
            )


def _refit_blocks(totals: np.ndarray, items: Iterable[tuple]) -> Iterator[tuple]:
    """Refit blocks one at a time. ``items`` is one partition of a union, so a shard's replies precede its blocks."""
    replies, counts = defaultdict(list), {}
    for shard, item in items:
        if not isinstance(item, _Block):
            replies[shard].append(item[1])
            continue
        if shard not in counts:
            counts[shard] = np.hstack(
                [
                    block_counts
                    for _, block_counts in sorted(replies.pop(shard), key=itemgetter(0))
                ]
            )
        yield shard, item.refitted(counts[shard], totals)
