"""Exact top-k search by inner product.

Queries are packed into blocks and candidates into shards. Each block-shard pair is a tile, scored by one matrix
product that keeps only the top ``k`` per query. Each block's top-k lists are then merged by tree reduction.
Nothing is broadcast, and no task holds more than one tile or a few lists in memory, regardless of input size.
"""

import math
from collections.abc import Iterator
from functools import partial
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, forall, lit
from pyspark.sql.types import IntegralType

from reviewmart.llm.tasks import map_batches, map_records
from reviewmart.operators.joins import shuffle_partitions
from reviewmart.sources.scratch import materialize_all

_SCORES_PER_BATCH = 1 << 21
_INT64_INFO = np.iinfo(np.int64)


class _TopKLists(NamedTuple):
    """The top candidates and their scores for each query in a block, in rank order."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    all_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return coalesce(all_finite, lit(False))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    tile_rows: int = 8192,
    fan_in: int = 8,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id, a null vector
    or a null or non-finite component are skipped. A query never matches a row with its own id. Ties go to the
    smaller id. Shorter vectors are zero-padded. Neither queries nor candidates are deduplicated.

    If both sides have integer embeddings, scores are exact longs, clamped to the int64 range on overflow.
    Otherwise they are doubles.

    :param tile_rows: the number of queries per block and candidates per shard.
    :param fan_in: the number of top-k lists merged at once.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    (blocks, block_count), (shards, shard_count) = (
        _build_vector_blocks(df, numeric_type, tile_rows)
        for df in (queries, candidates)
    )
    blocks, shards = materialize_all(blocks, shards)
    partition_count = min(block_count * shard_count, shuffle_partitions(candidates))

    def replicate_per_tile(
        vector_blocks: DataFrame, id_col: str, other_id_col: str, other_count: int
    ) -> DataFrame:
        explode_expr = f"explode(sequence(0L, {other_count - 1}L)) AS {other_id_col}"
        return (
            vector_blocks.toDF(id_col, f"{id_col}_vectors")
            .selectExpr("*", explode_expr)
            .repartition(partition_count, "block", "shard")
        )

    tiles = replicate_per_tile(blocks, "block", "shard", shard_count).hint("merge")
    tiles = tiles.join(
        replicate_per_tile(shards, "shard", "block", block_count), ["block", "shard"]
    )
    list_schema = "block long, shard long, lists binary"
    lists = map_records(tiles, partial(_search_tiles, k), list_schema)
    while shard_count > fan_in:
        merge_groups = lists.withColumn("shard", expr(f"shard div {fan_in}")).groupBy(
            "block", "shard"
        )
        lists = merge_groups.applyInArrow(
            lambda group: _merge_tree_node(group, k), list_schema
        )
        shard_count = math.ceil(shard_count / fan_in)
    result_schema = f"query_id long, rank int, vec_id long, score {numeric_type}"
    return lists.groupBy("block").applyInArrow(
        lambda group: _to_ranked_table(_merge_top_k(group, k)), result_schema
    )


def _build_vector_blocks(
    vectors: DataFrame, numeric_type: str, rows_per_block: int
) -> tuple[DataFrame, int]:
    """Pack valid vectors into similarly sized matrices numbered from 0; also return an upper bound on their count."""
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite_vector(col("embedding"))
    )
    valid_vectors = valid_vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
    )
    block_count = max(1, math.ceil(valid_vectors.count() / rows_per_block))
    return (
        map_batches(
            valid_vectors.repartition(block_count),
            _pack_vectors,
            "pack long, vectors binary",
        ),
        block_count,
    )


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := [batch for batch in batches if len(batch)]:
        rows = pa.Table.from_batches(batches).sort_by("vec_id")
        vectors = rows["embedding"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        components = vectors.flatten().to_numpy()
        if (
            components.dtype.kind == "i"
            and (max_magnitude := _max_abs(components)) < _INT64_INFO.max
        ):
            components = components.astype(np.min_scalar_type(-max_magnitude - 1))
        matrix = np.zeros((len(rows), lengths.max()), components.dtype)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
        packed = _serialise(rows["vec_id"].to_numpy(), matrix)
        yield pa.record_batch(
            {"pack": [TaskContext.get().partitionId()], "vectors": [packed]}
        )


def _search_tiles(k: int, tiles: Iterator[dict]) -> Iterator[dict]:
    for tile in tiles:
        (query_ids, queries), (candidate_ids, shard) = _deserialise(
            tile["block_vectors"]
        ), _deserialise(tile["shard_vectors"])
        queries, shard, score_type = _prepare_operands(queries, shard)
        batch_size = max(1, _SCORES_PER_BATCH // len(candidate_ids))
        # Over-fetch so that k candidates remain after self-matches are excluded.
        fetch_count = min(
            len(candidate_ids), k + np.unique_counts(candidate_ids).counts.max()
        )
        batch_results = []
        for start in range(0, len(queries), batch_size):
            scores = queries[start : start + batch_size] @ shard.T
            if scores.dtype == object:
                scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            top_indices = _top_k_indices(scores, fetch_count)
            top_scores = np.take_along_axis(scores, top_indices, 1).astype(score_type)
            batch_results.append(
                _sort_top_k(
                    _TopKLists(
                        query_ids[start : start + batch_size],
                        candidate_ids[top_indices],
                        top_scores,
                    ),
                    k,
                )
            )
        yield {
            "block": tile["block"],
            "shard": tile["shard"],
            "lists": _serialise(*map(np.concatenate, zip(*batch_results))),
        }


def _prepare_operands(
    queries: np.ndarray, shard: np.ndarray
) -> tuple[np.ndarray, np.ndarray, type]:
    """Return both matrices truncated to a common width, along with the score dtype.

    Integer matrices are cast to the fastest dtype in which their product is exact.
    """
    width = min(queries.shape[1], shard.shape[1])
    queries = queries[:, :width]
    shard = shard[:, :width]
    if queries.dtype.kind == "f":
        return queries, shard, np.float64
    score_bound = width * _max_abs(queries) * _max_abs(shard)
    exact_int_limits = {
        np.float32: 2**24,
        np.float64: 2**53,
        np.int64: 2**63,
        object: math.inf,
    }
    compute_dtype = next(
        dtype for dtype, limit in exact_int_limits.items() if score_bound < limit
    )
    return queries.astype(compute_dtype), shard.astype(compute_dtype), np.int64


def _max_abs(integers: np.ndarray) -> int:
    return max(int(integers.max(initial=0)), -int(integers.min(initial=0)))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores without a full sort. Ties go to the lowest index."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above_cutoff = scores > cutoff
    at_cutoff = scores == cutoff
    remaining_slots = k - above_cutoff.sum(axis=1, keepdims=True)
    is_selected = above_cutoff | (
        at_cutoff & (at_cutoff.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
    return np.nonzero(is_selected)[1].reshape(len(scores), k)


def _sort_top_k(lists: _TopKLists, k: int) -> _TopKLists:
    """Return the first ``k`` entries of each list by descending score, then ascending id. Self-matches sort last."""
    descending_key = -lists.scores if lists.scores.dtype.kind == "f" else ~lists.scores
    order = np.lexsort(
        (lists.ids, descending_key, lists.ids == lists.query_ids[:, None])
    )[:, :k]
    return _TopKLists(
        lists.query_ids, *(np.take_along_axis(values, order, 1) for values in lists[1:])
    )


def _merge_top_k(group: pa.Table, k: int) -> _TopKLists:
    query_ids, candidate_ids, scores = zip(
        *map(_deserialise, group["lists"].to_pylist())
    )
    return _sort_top_k(
        _TopKLists(query_ids[0], np.hstack(candidate_ids), np.hstack(scores)), k
    )


def _merge_tree_node(group: pa.Table, k: int) -> pa.Table:
    return group.select(["block", "shard"])[:1].append_column(
        "lists", [[_serialise(*_merge_top_k(group, k))]]
    )


def _to_ranked_table(lists: _TopKLists) -> pa.Table:
    query_indices, rank_indices = match_indices = np.nonzero(
        lists.ids != lists.query_ids[:, None]
    )
    columns = [
        lists.query_ids[query_indices],
        (rank_indices + 1).astype(np.int32),
        lists.ids[match_indices],
        lists.scores[match_indices],
    ]
    return pa.table(columns, ["query_id", "rank", "vec_id", "score"])


def _serialise(*arrays: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _deserialise(content: bytes) -> list[np.ndarray]:
    return list(np.load(BytesIO(content)).values())
