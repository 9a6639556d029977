"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_set, desc

from reviewmart.operators import membership, ordered
from reviewmart.operators.cleaning import normalize_columns
from reviewmart.operators.communities import detect_communities
from reviewmart.operators.components import connected_components
from reviewmart.operators.cooccurrence import top_cooccurring_items
from reviewmart.operators.joins import lookup
from reviewmart.operators.keys import (
    DimensionMembers,
    assign_surrogate_keys,
    first_occurrences,
)
from reviewmart.operators.linear import AffineMap, ConvergenceError, solve_fixed_point
from reviewmart.operators.ordered import integer_blocks, with_preceding_aggregates
from reviewmart.operators.quantiles import exact_percentiles
from reviewmart.operators.sampling import sample_rows
from reviewmart.schemas import SchemaError
from reviewmart.sources.deliveries import split_into_deliveries
from reviewmart.sources.scratch import materialize
from tests.comparing import assert_same_rows, collect_sorted_rows

POSITIONS = [
    base + step
    for base in (-(2**63), -40, 2**16 - 40, 2**40 - 40, 2**63 - 80)
    for step in range(80)
]


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def stored(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.sql("SELECT 1, 2")
    assert normalize_columns(df.toDF("App Id", "author.SteamID")).columns == [
        "app_id",
        "author_steamid",
    ]
    with pytest.raises(SchemaError, match="app_id"):
        normalize_columns(df.toDF("App Id", "app.id"))


@pytest.mark.parametrize(
    "small_group_rows",
    [None, 0, 200, 400],
    ids=["unsized", "all cut", "one cut", "none cut"],
)
def test_running_aggregates_carry_across_blocks(
    stored, draw, monkeypatch, small_group_rows
):
    monkeypatch.setattr(ordered, "SMALL_GROUP_ROWS", small_group_rows)
    rows = [
        (draw.choice("aab"), position, draw.choice([None, -3, 1, 50]))
        for position in POSITIONS
    ]
    value_col = col("value")
    shuffled_df = stored(
        draw.sample(rows, len(rows)), "key string, position bigint, value bigint"
    )
    result_df = with_preceding_aggregates(
        shuffled_df,
        within=["key"],
        large_in=None if small_group_rows is None else shuffled_df,
        order=["position"],
        blocks=integer_blocks("position"),
        sums={"before": value_col},
        maxima={"previous": col("position")},
        totals={"all": value_col},
    )

    def compute_expected(key, position):
        group = [
            (row_position, value or 0)
            for row_key, row_position, value in rows
            if row_key == key
        ]
        preceding = dict(row for row in group if row[0] < position)
        return (
            sum(preceding.values()),
            max(preceding, default=None),
            sum(value for _, value in group),
        )

    assert_same_rows(
        result_df.collect(), [(*row, *compute_expected(*row[:2])) for row in rows]
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_surrogate_keys_follow_first_occurrence_and_continue_from_max_id(
    stored, draw, partitions
):
    rows = [(position, draw.randrange(150)) for position in POSITIONS]
    source_df = stored(rows, "row_no bigint, key int").repartition(partitions)
    existing_df = stored([(40, 3), (7, 5)], "id bigint, key int")
    new_keys = [
        key for key in dict.fromkeys(key for _, key in rows) if key not in (3, 5)
    ]
    added_df = assign_surrogate_keys(
        DimensionMembers(first_occurrences(source_df, "key"), ["key"]), existing_df
    )
    assert collect_sorted_rows(added_df) == list(enumerate(new_keys, start=41))


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(stored, draw, how):
    df = stored(
        [(n, draw.choice([1, 1, 2, None, draw.randrange(60)])) for n in range(600)],
        "n int, key bigint",
    )
    lookup_df = stored(
        [(key, str(key)) for key in [1, None, *range(1, 40, 2)]],
        "key int, value string",
    )
    assert collect_sorted_rows(
        lookup(df, lookup_df, ["key"], how, spread_by="n")
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("most_ranges", [1, 7, 200])
def test_key_filters_are_exact_regardless_of_range_prefilter(
    stored, monkeypatch, most_ranges
):
    monkeypatch.setattr(membership, "MOST_RANGES", most_ranges)
    history = stored([(key, -key) for key in range(300)], "key bigint, value int")
    batch = stored([(key,) for key in range(0, 400, 4)], "key int")
    assert collect_sorted_rows(
        membership.filter_matching_keys(history, batch, ["key"])
    ) == [(key, -key) for key in range(0, 300, 4)]
    assert membership.filter_matching_keys(
        history, batch.filter("key < 0"), ["key"]
    ).isEmpty()
    assert collect_sorted_rows(membership.filter_new_keys(batch, history, ["key"])) == [
        (key,) for key in range(300, 400, 4)
    ]


def test_covering_ranges_exclude_widest_gaps(stored, monkeypatch):
    monkeypatch.setattr(membership, "MOST_RANGES", 3)
    df = stored([(position,) for position in [*POSITIONS, None]], "key bigint")
    expected = [(-(2**63), -(2**63) + 79), (-40, 2**40 + 39), (2**63 - 80, 2**63 - 1)]
    assert membership.covering_ranges(df, "key") == expected


@pytest.mark.parametrize("small_group_rows", [0, 100, 1000])
def test_percentiles_match_numpy(stored, draw, monkeypatch, small_group_rows):
    monkeypatch.setattr(ordered, "SMALL_GROUP_ROWS", small_group_rows)
    groups = {
        1: [draw.lognormvariate(3, 3) * draw.choice([1, 1, -1, 0]) for _ in range(501)],
        2: [4.0],
        3: [1.0, 2.0],
    }
    df = stored(
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value double",
    )
    quantiles = {"low": 0.0, "third": 1 / 3, "tail": 0.95, "high": 1.0}
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(df, "key", "value", quantiles).collect(), expected
    )


@pytest.mark.parametrize(
    ("giants", "min_shared", "items"),
    [(0, 2, 60), (1, 1, 60), (1, 2, 60), (4, 2, 60), (70, 3, 60), (70, 2, 900)],
)
def test_top_cooccurring_items_are_exact_for_any_basket_size(
    stored, draw, giants, min_shared, items
):
    sizes = [
        *(draw.randint(30, 60) for _ in range(giants)),
        *(draw.randint(1, 6) for _ in range(80)),
    ]
    baskets = [draw.sample(range(-5, items - 5), size) for size in sizes]
    baskets += baskets[-10:]
    baskets_df = stored(
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "basket bigint, item bigint",
    )

    neighbors = defaultdict(list)
    for (item, neighbor), count in Counter(
        pair for items in baskets for pair in permutations(items, 2)
    ).items():
        if count >= min_shared:
            neighbors[item].append((-count, neighbor))
    expected = [
        (item, neighbor, -negated_count, rank)
        for item, candidates in neighbors.items()
        for rank, (negated_count, neighbor) in enumerate(
            sorted(candidates)[:4], start=1
        )
    ]
    assert_same_rows(
        top_cooccurring_items(baskets_df, 4, min_shared, tile_items=8).collect(),
        expected,
    )


@pytest.mark.parametrize("tree_depth", [0, 2])
def test_connected_components_of_chain_star_and_isolated_node(stored, draw, tree_depth):
    chain = draw.sample(range(300), 300)
    leaves = range(1001, 1200)
    edges = [*pairwise(chain), *((1000, leaf) for leaf in leaves), (5000, 5000)]
    labels = connected_components(stored(edges, "source int, target int"), tree_depth)
    components = labels.groupBy("label").agg(collect_set("node"))
    assert sorted(sorted(nodes) for _, nodes in components.collect()) == [
        sorted(chain),
        [1000, *leaves],
        [5000],
    ]


def test_detects_communities_in_ring_of_cliques(stored):
    cliques = [list(range(start, start + 7)) for start in range(0, 42, 7)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 8) % 42) for clique in cliques]
    graph = stored([(*edge, 1) for edge in edges], "source int, target int, weight int")
    with pytest.raises(ConvergenceError):
        detect_communities(graph, max_sweeps=1)
    labels = detect_communities(graph)
    assert (
        sorted(
            sorted(nodes)
            for _, nodes in labels.groupBy("label").agg(collect_set("node")).collect()
        )
        == cliques
    )


def test_solves_fixed_point_of_ill_conditioned_system(stored):
    edges = stored(
        [(1, 2, 0.9999), (2, 1, 0.9999), (1, 3, -0.5)],
        "source int, target int, weight double",
    )
    system = AffineMap(
        edges, stored([(1, 1.0), (2, 0.0), (3, 2.0)], "node int, value double")
    )
    x1 = 1 / (1 - 0.9999**2)
    assert_same_rows(
        solve_fixed_point([system], 2).collect(),
        [(1, x1), (2, 0.9999 * x1), (3, 2 - x1 / 2)],
        1e-5,
    )
    with pytest.raises(ConvergenceError):
        solve_fixed_point([system], 1, max_passes=1)


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(1000)
    sample = collect_sorted_rows(sample_rows(df, "id"))
    assert sorted(draw_no for _, draw_no in sample) == list(range(1, 11))
    assert (
        collect_sorted_rows(
            sample_rows(df.repartition(7).sortWithinPartitions(desc("id")), "id")
        )
        == sample
    )
    assert collect_sorted_rows(sample_rows(df, "id", seed=1)) != sample
    decile_counts = Counter(
        key // 100
        for seed in range(10)
        for key, _ in sample_rows(df, "id", 100, seed).collect()
    )
    assert all(65 < decile_counts[decile] < 135 for decile in range(10))


def test_feed_batches_are_consecutive_and_complete(stored):
    feed = stored(
        [(position,) for position in POSITIONS + POSITIONS[:50]], "row_no bigint"
    )
    batches = [collect_sorted_rows(batch) for batch in split_into_deliveries(feed, 3)]
    assert len(batches) == 3 and all(batches)
    assert [row for batch in batches for row in batch] == collect_sorted_rows(feed)
