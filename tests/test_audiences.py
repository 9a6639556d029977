"""Test the iterative audience analyses against dense linear algebra solutions and planted communities."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from reviewmart.plans.analytics import audiences, queries
from tests.comparing import assert_same_rows, run_reference_sql, collect_sorted_rows
from tests.rows import make_df, review


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_flow_rank_matches_stationary_distribution(spark, awkward_data):
    review_order_sql = "SELECT author_steamid, app_id FROM result GROUP BY ALL ORDER BY min(timestamp_created), app_id"
    paths = defaultdict(list)
    for author, app_id in run_reference_sql(
        awkward_data, "complete_reviews", review_order_sql
    ):
        paths[author].append(app_id)
    games = sorted({app_id for path in paths.values() for app_id in path})
    edge_counts = Counter(edge for path in paths.values() for edge in pairwise(path))
    weights = np.array(
        [[edge_counts[source, target] for target in games] for source in games],
        dtype=float,
    )
    adjusted_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transition_matrix = 0.85 * adjusted_weights / adjusted_weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(games)
    expected = zip(
        games, weights.sum(axis=0), np.linalg.matrix_power(transition_matrix, 500)[0]
    )
    assert_same_rows(queries.game_flow_rank(spark, awkward_data).collect(), expected)


def test_dangling_nodes_redistribute_rank_uniformly(spark):
    rows = [
        review(0, app_id=1),
        review(1, app_id=2),
        review(2, app_id=3, author_steamid=7),
    ]
    ranks_df = audiences.game_flow_rank(make_df(spark, "game_reviews", rows))
    assert_same_rows(
        ranks_df.collect(), [(1, 0, 1 / 3.85), (2, 1, 1.85 / 3.85), (3, 0, 1 / 3.85)]
    )


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_adjusted_scores_solve_the_normal_equations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reviews = run_reference_sql(
        data_dir, "clean_reviews", "SELECT app_id, steam_id, recommended FROM result"
    )
    app_ids, authors, recommendations = zip(*reviews)
    games, game_idx = np.unique(app_ids, return_inverse=True)
    author_idx = np.unique(authors, return_inverse=True)[1] + len(games)
    ratings = np.array(recommendations, dtype=float)
    normal_matrix = 5.0 * np.eye(author_idx.max() + 1)
    rhs = np.zeros(author_idx.max() + 1)
    for indices in (game_idx, author_idx):
        np.add.at(rhs, indices, ratings - ratings.mean())
        np.add.at(normal_matrix, (indices, game_idx), 1)
        np.add.at(normal_matrix, (indices, author_idx), 1)
    counts = np.bincount(game_idx)
    expected = zip(
        games,
        counts,
        np.bincount(game_idx, ratings) / counts,
        ratings.mean() + np.linalg.solve(normal_matrix, rhs),
    )
    assert_same_rows(
        queries.adjusted_game_scores(spark, data_dir).collect(),
        expected,
        tolerance=1e-8,
    )


def test_game_and_sole_author_split_effect_equally_at_high_review_counts(spark):
    base_df = spark.range(300_000).selectExpr(
        "id % 3 = 0 AS recommended", "sign(id % 3) AS pair"
    )
    reviews_df = base_df.selectExpr(
        "recommended", "bigint(pair) AS app_id", "bigint(pair) AS author_steamid"
    )
    expected = [
        (
            app_id,
            count,
            positive_rate,
            1 / 3 + (positive_rate - 1 / 3) * count / (2 * count + 5),
        )
        for app_id, count, positive_rate in [(0, 100_000, 1.0), (1, 200_000, 0.0)]
    ]
    assert_same_rows(
        audiences.adjusted_game_scores(reviews_df).collect(), expected, tolerance=1e-7
    )


def test_recovers_planted_communities_despite_author_spanning_all_clusters(spark):
    rng = random.Random(3)
    clusters = [list(range(start, start + 12)) for start in (100, 200, 300)]
    pairs = [
        (author, app_id)
        for author in range(240)
        for app_id in rng.sample(clusters[author % 3], 4)
    ]
    pairs += [(999, app_id) for cluster in clusters for app_id in cluster] + [(1000, 7)]
    rows = [
        review(
            row_no,
            author_steamid=author,
            app_id=app_id,
            timestamp_created=rng.randrange(1, 10**9),
        )
        for row_no, (author, app_id) in enumerate(pairs)
    ]
    audience_sizes = Counter(app_id for _, app_id in pairs)
    expected = [
        (
            app_id,
            audience_sizes[app_id],
            max(cluster, key=audience_sizes.get),
            len(cluster),
        )
        for cluster in [[7], *clusters]
        for app_id in cluster
    ]
    assert (
        collect_sorted_rows(
            audiences.audience_communities(make_df(spark, "game_reviews", rows))
        )
        == expected
    )


def test_communities_group_games_never_reviewed_consecutively(spark):
    rng = random.Random(4)
    clusters = [list(range(start, start + 6)) for start in (100, 200, 300)]
    rows = []
    for author in range(150):
        interleaved = zip(
            rng.sample(clusters[author % 3], 5), rng.sample(range(1000, 1040), 5)
        )
        for timestamp, app_id in enumerate(sum(interleaved, ())[:-1], start=1):
            rows.append(
                review(
                    len(rows),
                    author_steamid=author,
                    app_id=app_id,
                    timestamp_created=timestamp,
                )
            )
    community_by_game = dict(
        collect_sorted_rows(
            audiences.audience_communities(make_df(spark, "game_reviews", rows)),
            "app_id",
            "community",
        )
    )
    cluster_labels = [
        {community_by_game[app_id] for app_id in cluster} for cluster in clusters
    ]
    assert [len(labels) for labels in cluster_labels] == [1, 1, 1] and len(
        set.union(*cluster_labels)
    ) == 3


def test_sample_communities_cover_all_games_and_group_co_reviewed_games(
    spark, sample_data
):
    pairs = run_reference_sql(
        sample_data,
        "complete_reviews",
        "SELECT DISTINCT author_steamid, app_id FROM result",
    )
    results = queries.game_audience_communities(spark, sample_data).collect()
    assert sorted(row[:2] for row in results) == sorted(
        Counter(app_id for _, app_id in pairs).items()
    )
    community_by_game = {row.app_id: row.community for row in results}
    labels_by_author = defaultdict(list)
    for author, app_id in pairs:
        labels_by_author[author].append(community_by_game[app_id])
    same_community = [
        a == b
        for labels in labels_by_author.values()
        if len(labels) <= 10
        for a, b in combinations(labels, 2)
    ]
    random_baseline = sum(
        (size / len(pairs)) ** 2
        for size in Counter(community_by_game[app_id] for _, app_id in pairs).values()
    )
    assert np.mean(same_community) > 2 * random_baseline
