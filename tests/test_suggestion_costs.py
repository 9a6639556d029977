"""Check that recommendations shuffle and write less data in total than one membership vector per like."""

import pytest

from reviewmart.plans.learning import suggestions, tastes
from reviewmart.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.measuring import measured

NUM_LIKES = 20_000
MEMBERSHIP_BYTES = 32 * 8

pytestmark = pytest.mark.usefixtures("nothing_fits_broadcast")


@pytest.fixture
def reviews(spark):
    """Return reviews in which each author likes four distinct games."""
    app_id_expr = "pmod(xxhash64(id), 12) * 4 + id % 4 AS app_id"
    select_exprs = [
        "id DIV 4 AS author_steamid",
        app_id_expr,
        "id AS timestamp_created",
        "true AS recommended",
    ]
    return materialize(spark.range(NUM_LIKES).selectExpr(*select_exprs))


def test_iterations_do_not_shuffle_or_write_memberships_per_like(spark, reviews):
    with measured(spark) as metrics:
        recommendations_df = materialize(suggestions.generate_recommendations(reviews))
    assert recommendations_df.count() == NUM_LIKES // 4 * 10
    assert metrics.bytes_shuffled + metrics.bytes_written < NUM_LIKES * MEMBERSHIP_BYTES


def test_hit_rate_evaluation_stays_within_io_budget(spark, reviews):
    with measured(spark) as metrics:
        train_df, holdout_df = suggestions.split_likes(reviews)
        hit_rates = suggestions.compute_hit_rates(
            suggestions.generate_recommendations(train_df), holdout_df
        ).collect()
    assert [row.held_out_likes for row in hit_rates] == [NUM_LIKES // 4] * 10
    assert metrics.bytes_shuffled + metrics.bytes_written < NUM_LIKES * MEMBERSHIP_BYTES


def test_long_tail_games_are_aggregated_locally(spark):
    app_id_expr = "IF(id % 2 = 0, pmod(xxhash64(id), 8), 8 + id DIV 8) AS app_id"
    likes_df = materialize(
        spark.range(NUM_LIKES).selectExpr("id DIV 2 AS author_steamid", app_id_expr)
    )
    with measured(spark) as metrics:
        recommendations_df = materialize(suggestions.generate_recommendations(likes_df))
    assert recommendations_df.count() == NUM_LIKES // 2 * 10
    assert metrics.bytes_shuffled + metrics.bytes_written < NUM_LIKES * MEMBERSHIP_BYTES


def test_smaller_blocks_do_not_shuffle_extra_partial_sums(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    select_exprs = [
        "id DIV 20 AS author_steamid",
        "pmod(xxhash64(id), 50) * 20 + id % 20 AS app_id",
    ]
    likes_df = materialize(spark.range(3000 * parallelism).selectExpr(*select_exprs))
    with measured(spark) as baseline_metrics:
        expected = suggestions.generate_recommendations(likes_df, passes=2).collect()
    monkeypatch.setattr(tastes, "LIKES_PER_BLOCK", 750)
    with measured(spark) as small_block_metrics:
        actual = suggestions.generate_recommendations(likes_df, passes=2).collect()
    assert_same_rows(actual, expected)
    assert small_block_metrics.bytes_shuffled < 1.1 * baseline_metrics.bytes_shuffled


def test_hit_rate_evaluation_does_not_shuffle_recommendations(spark, reviews):
    train_df, holdout_df = suggestions.split_likes(reviews)
    recommendations_df = suggestions.generate_recommendations(
        train_df, places=40, passes=0
    )
    with measured(spark) as metrics:
        hit_rates = suggestions.compute_hit_rates(
            recommendations_df, holdout_df, places=40
        ).collect()
    assert (
        max(row.hits for row in hit_rates)
        == holdout_df.join(recommendations_df, ["author_steamid", "app_id"]).count()
    )
    assert metrics.bytes_shuffled < 2 * recommendations_df.count()


def test_recommends_low_ranked_games_to_authors_with_many_likes(spark):
    like_counts = [300, 295, 200, 129, 128, 2]
    pairs = [
        (author, game)
        for author, num_likes in enumerate(like_counts)
        for game in range(num_likes)
    ]
    likes_df = spark.createDataFrame(pairs, "author_steamid bigint, app_id bigint")
    unseen_games = {
        author: range(num_likes, 300)[:10]
        for author, num_likes in enumerate(like_counts)
    }
    expected = [
        (author, rank, game)
        for author in unseen_games
        for rank, game in enumerate(unseen_games[author], start=1)
    ]
    assert_same_rows(
        suggestions.generate_recommendations(likes_df, groups=1, passes=1)
        .drop("score")
        .collect(),
        expected,
    )


def test_recommendations_are_independent_of_partitioning(spark, reviews, monkeypatch):
    expected = suggestions.generate_recommendations(reviews, passes=2).collect()
    for name, size in {
        "LIKES_PER_SHARD": NUM_LIKES // 11,
        "LIKES_PER_BLOCK": 101,
        "GAMES_PER_HOME": 2,
    }.items():
        monkeypatch.setattr(tastes, name, size)
    assert_same_rows(
        suggestions.generate_recommendations(reviews, passes=2).collect(), expected
    )
