"""Test that community detection optimizations do not change the results."""

from decimal import Decimal
from itertools import combinations

import pytest

from reviewmart.operators import communities
from reviewmart.sources.scratch import materialize


@pytest.mark.parametrize(
    ("first", "searched_as"), [(2**63 - 9, "bigint"), (2**63 - 4, "decimal(20,0)")]
)
def test_decimal_ids_are_processed_as_bigint_when_all_fit(
    spark, monkeypatch, first, searched_as
):
    node_dtypes = set()
    original_best_moves = communities._best_moves

    def spy_best_moves(state, *args, **kwargs):
        node_dtypes.add(dict(state.dtypes)["node"])
        return original_best_moves(state, *args, **kwargs)

    monkeypatch.setattr(communities, "_best_moves", spy_best_moves)
    monkeypatch.setattr(communities, "HUB_LINKS", 3, raising=False)
    cliques = [
        [Decimal(first + offset) for offset in offsets]
        for offsets in (range(4), range(4, 9))
    ]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (cliques[0][0], cliques[1][0])
    ]
    edges_df = spark.createDataFrame(
        pairs, "source decimal(20,0), target decimal(20,0)"
    ).selectExpr("*", "1 AS weight")
    result_df = communities.detect_communities(materialize(edges_df))
    labels = dict(sorted(result_df.collect()))
    assert (
        sorted(
            [node for node in labels if labels[node] == label]
            for label in set(labels.values())
        )
        == cliques
    )
    assert node_dtypes == {searched_as} and result_df.dtypes == [
        ("node", "decimal(20,0)"),
        ("label", "decimal(20,0)"),
    ]
