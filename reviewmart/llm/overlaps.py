"""Verify candidate pairs against their full shingle sets, without shuffling a set for every pair.

Pairs are hash-partitioned by source and target into a square grid of tiles. Each set is shuffled once to each
tile that needs it, regardless of how many pairs in that tile reference it.
"""

import math
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.spans import lengths_to_offsets
from reviewmart.llm.tasks import materialize_and_clean_shuffle
from reviewmart.operators.joins import fits_broadcast

# Bounds per-task memory; does not affect results.
SHINGLES_PER_TILE = 1 << 20


def filter_similar_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``source``, ``target`` pairs of row ids whose Jaccard similarity is at least ``threshold``.

    :param pairs: candidate pairs, each with the ``size`` of its source set.
    :param shingle_sets: materialized output of :func:`~reviewmart.llm.shingles.build_shingle_sets`.
    """
    pairs = materialize_and_clean_shuffle(pairs.select("source", "target", "size"))
    grid_size = math.ceil(
        math.sqrt(2 * (pairs.agg(F.sum("size")).first()[0] or 1) / SHINGLES_PER_TILE)
    )
    tile_expr = f"pmod(xxhash64(source), {grid_size}) * {grid_size} + pmod(xxhash64('target', target), {grid_size}) AS tile"
    tile_assignments = materialize_and_clean_shuffle(
        pairs.selectExpr(
            tile_expr, "explode(array(source, target)) AS row_id"
        ).distinct()
    )
    # Spark estimates an array's size as that of a single element, so without a hint it would broadcast the sets.
    tile_assignments = tile_assignments.hint(
        "broadcast" if fits_broadcast(tile_assignments) else "shuffle_hash"
    )
    replicated_sets = shingle_sets.selectExpr(
        "row_id", "size", "prefix || suffix AS shingles"
    ).join(tile_assignments, "row_id")
    tiles = (
        pairs.selectExpr(tile_expr, "source", "target")
        .groupBy("tile")
        .cogroup(replicated_sets.groupBy("tile"))
    )
    return tiles.applyInArrow(
        lambda tile_pairs, tile_sets: _filter_similar_in_tile(
            threshold, tile_pairs, tile_sets
        ),
        "source long, target long",
    )


def _filter_similar_in_tile(
    threshold: Fraction, pairs: pa.Table, shingle_sets: pa.Table
) -> pa.Table:
    shingle_lists = shingle_sets["shingles"].combine_chunks()
    row_ids = shingle_sets["row_id"].to_pylist()
    keys, key_indices = np.unique(
        shingle_lists.flatten().to_numpy(), return_inverse=True
    )
    shingles = dict(
        zip(
            row_ids,
            np.split(
                key_indices,
                lengths_to_offsets(shingle_lists.value_lengths().to_numpy())[1:-1],
            ),
        )
    )
    sizes = dict(zip(row_ids, shingle_sets["size"].to_pylist()))

    pairs = pairs.select(["source", "target"]).sort_by("target")
    numerator, denominator = threshold.as_integer_ratio()
    in_target = np.zeros(len(keys), bool)
    match_mask = []
    for target, target_pairs in groupby(
        zip(*(column.to_numpy().tolist() for column in pairs.columns)), itemgetter(1)
    ):
        in_target[shingles[target]] = True
        for source, _ in target_pairs:
            overlap = int(np.count_nonzero(in_target[shingles[source]]))
            match_mask.append(
                overlap * (numerator + denominator)
                >= (sizes[source] + sizes[target]) * numerator
            )
        in_target[shingles[target]] = False
    return pairs.filter(pa.array(match_mask, pa.bool_()))
