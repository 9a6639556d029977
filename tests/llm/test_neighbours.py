"""Tests for exact top-k search, checked against brute-force pairwise scoring."""

import math
import random

import pytest

from reviewmart.llm.neighbours import top_k
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_df

INTEGERS, DOUBLES = (
    f"vec_id long, embedding array<{dtype}>" for dtype in ("long", "double")
)


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_matches = sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_matches, start=1)
        ]
    return results


@pytest.mark.parametrize("k", [1, 7, 500])
def test_tree_merge_handles_ties_duplicates_and_mismatched_dimensions(spark, k):
    rng = random.Random(k)
    rows = [
        (i - 50, [rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 3, 3]))])
        for i in range(150)
    ]
    rows += rows[:12] + [(i, [1, 1, 1]) for i in range(200, 260)]
    queries = rows[::5]
    result_df = top_k(
        make_df(spark, queries, INTEGERS),
        make_df(spark, rows, INTEGERS),
        k,
        tile_rows=25,
        fan_in=2,
    )
    assert_same_rows(result_df.collect(), brute_force(queries, rows, k))


@pytest.mark.parametrize("scale", [127, 2**12, 2**30])
def test_integer_scores_are_exact_where_floats_would_round(spark, scale):
    rows = [(i, [scale + i, scale - i, -scale - 1]) for i in range(12)]
    vectors_df = make_df(spark, rows, INTEGERS)
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 3)) == brute_force(
        rows, rows, 3
    )


def test_clamps_overflowing_scores_to_int64_range(spark):
    vectors_df = make_df(
        spark, [(0, [2**62]), (1, [2**63 - 1]), (2, [-(2**63)]), (3, [1])], INTEGERS
    )
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 3, 2**62), (0, 3, 2, -(2**63))]
    assert (
        collect_sorted_rows(top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5))
        == expected
    )


def test_ignores_invalid_rows_and_extra_columns(spark):
    valid_rows = [(1, [0.5, 1.0]), (2, [2.0, -0.25]), (3, [0.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_df(spark, valid_rows + invalid_rows, DOUBLES).selectExpr(
        "*", "'x' AS score", "0 AS block"
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, 20).collect(),
        brute_force(valid_rows, valid_rows, 20),
    )


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    single_row_df = make_df(spark, [(1, [1])], INTEGERS)
    empty_df = make_df(spark, [], INTEGERS)
    assert [
        top_k(*inputs, 3).count()
        for inputs in (
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        )
    ] == [0, 0, 0]
