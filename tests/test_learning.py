"""Test the models for holdout accuracy, data leakage and edge-case handling."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from reviewmart.plans.inputs import InputTables
from reviewmart.plans.learning import forecasts, outcomes, queries, suggestions, text
from reviewmart.plans.load.cleaning import clean_reviews
from reviewmart.sources.scratch import materialize
from tests.comparing import assert_same_rows, run_reference_sql, collect_sorted_rows
from tests.rows import DAY, NEW_YEAR_2020, make_df, review


def rows_after_cutoff(data_dir: str, columns: str = "row_no") -> list[tuple]:
    query = f"SELECT {columns} FROM result WHERE year(timestamp_created) >= 2020 ORDER BY row_no"
    return run_reference_sql(data_dir, "clean_reviews", query)


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (queries.predict_recommendation, 0.67),
        (queries.predict_helpful_review, 0.70),
        (queries.review_text_sentiment, 0.85),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(spark, sample_data, query, least_area):
    row_numbers, labels, probability = map(
        np.array, zip(*collect_sorted_rows(query(spark, sample_data)))
    )
    assert [(row_no,) for row_no in row_numbers] == rows_after_cutoff(sample_data)
    assert ((probability >= 0) & (probability <= 1)).all()
    assert (probability[labels][:, None] > probability[~labels]).mean() >= least_area


def test_post_review_play_rmse_beats_mean_baseline(spark, sample_data):
    predictions = collect_sorted_rows(
        queries.predict_post_review_play(spark, sample_data)
    )
    label_columns = "row_no, ln(1 + greatest(author_playtime_forever - author_playtime_at_review, 0))"
    assert_same_rows(
        [row[:2] for row in predictions], rows_after_cutoff(sample_data, label_columns)
    )
    _, actual, predicted = map(np.array, zip(*predictions))
    assert np.sqrt(np.mean((actual - predicted) ** 2)) <= 0.85 * actual.std()


@pytest.mark.parametrize(
    ("model", "hidden"),
    [
        (outcomes.predict_recommendation, {"recommended": "NOT recommended"}),
        (text.predict_verdict_from_text, {"recommended": "NOT recommended"}),
        (outcomes.predict_post_review_play, {"author_playtime_forever": "12345D"}),
        (
            outcomes.predict_helpful_review,
            dict.fromkeys(
                [
                    "votes_helpful",
                    "votes_funny",
                    "weighted_vote_score",
                    "comment_count",
                ],
                "9",
            ),
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_model(spark, awkward_data, model, hidden):
    clean_df = clean_reviews(
        InputTables(spark, awkward_data).raw_reviews, keep_text=True
    )
    reviews = materialize(clean_df.withColumn("text_length", length("review_text")))
    altered_reviews = reviews.withColumns(
        {
            name: F.expr(f"IF(timestamp_created < {NEW_YEAR_2020}, {name}, {expr})")
            for name, expr in hidden.items()
        }
    )
    scores, altered_scores = (
        [row[::2] for row in model(df).collect()] for df in (reviews, altered_reviews)
    )
    assert_same_rows(scores, altered_scores)
    assert len(scores) == len(rows_after_cutoff(awkward_data))
    assert all(math.isfinite(score) for _, score in scores)


@pytest.mark.parametrize(
    "model", [outcomes.predict_recommendation, text.predict_verdict_from_text]
)
def test_predicts_prior_when_training_data_is_insufficient(spark, model):
    train_row = review(0, timestamp_created=5)
    holdout_row = review(1)
    assert collect_sorted_rows(
        model(make_df(spark, "game_reviews", [holdout_row])), "probability"
    ) == [(0.5,)]
    assert collect_sorted_rows(
        model(make_df(spark, "game_reviews", [train_row, holdout_row])), "probability"
    ) == [(1.0,)]


def test_extract_terms_handles_multilingual_text_without_truncation(spark):
    df = spark.createDataFrame(
        [("x " * 9000 + "Très BIEN, 很好玩! \U0001f44d",)], "review string"
    )
    assert df.select(text.extract_terms("review")).first()[0][9000:] == [
        "très",
        "bien",
        "很好玩",
        "\U0001f44d",
        "很好",
        "好玩",
    ]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_data):
    likes_sql = """SELECT author_steamid, app_id FROM result WHERE recommended
                 GROUP BY ALL ORDER BY min(timestamp_created), app_id"""
    likes = defaultdict(list)
    recommended = defaultdict(list)
    for author, app_id in run_reference_sql(sample_data, "complete_reviews", likes_sql):
        likes[author].append(app_id)
    holdout = {
        author: games.pop() for author, games in likes.items() if len(games) >= 3
    }
    like_counts = Counter(app_id for games in likes.values() for app_id in games)
    ranking = sorted(like_counts, key=lambda app_id: (-like_counts[app_id], app_id))
    for author, _, app_id, _ in collect_sorted_rows(
        queries.recommend_games(spark, sample_data)
    ):
        recommended[author].append(app_id)

    assert recommended.keys() == likes.keys()
    assert all(
        len(set(games) & like_counts.keys() - set(likes[author])) == 10
        for author, games in recommended.items()
    )
    baseline_hits = sum(
        game in [g for g in ranking if g not in likes[author]][:10]
        for author, game in holdout.items()
    )
    assert (
        sum(game in recommended[author] for author, game in holdout.items())
        > 1.3 * baseline_hits
    )

    hits_at_k = [
        sum(game in recommended[author][:k] for author, game in holdout.items())
        for k in range(1, 11)
    ]
    expected = [
        (k, len(holdout), hits, hits / len(holdout))
        for k, hits in enumerate(hits_at_k, start=1)
    ]
    assert_same_rows(
        queries.suggestion_hit_rates(spark, sample_data).collect(), expected
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(5)
    likes = {
        author: set(rng.sample(range(70), size))
        for author, size in enumerate([70, 66, 40] + [1, 2, 5] * 20)
    }
    like_matrix = np.array(
        [[game in games for game in range(70)] for games in likes.values()], dtype=float
    )
    like_counts = like_matrix.sum(axis=1, keepdims=True)
    prior = like_matrix.sum(axis=0)[:, None] / like_matrix.sum()
    odds = (
        like_matrix @ np.eye(4)[np.argsort(np.argsort(-prior[:, 0], kind="stable")) % 4]
    )
    for _ in range(3):
        clusters = odds.argmax(axis=1)
        weights = (
            odds
            / odds.sum(axis=1, keepdims=True)
            * np.minimum(1, 10 / like_counts)
            * (like_counts > 1)
        )
        smoothed = like_matrix.T @ weights + 100 * prior
        totals = (like_counts * weights).sum(axis=0)
        log_probs = (
            like_matrix[:, :, None]
            * np.log(np.abs(smoothed - weights[:, None]) / (totals + 100))
        ).sum(axis=1)
        odds = np.exp(log_probs - log_probs.max(axis=1, keepdims=True)) * (totals + 1)
    expected = []
    for author, scores in enumerate((smoothed / (totals + 100)).T[clusters]):
        top_scores = sorted(scores[like_matrix[author] == 0], reverse=True)[:10]
        expected += [
            (author, rank, score) for rank, score in enumerate(top_scores, start=1)
        ]
    df = spark.createDataFrame(
        [(a, g) for a in likes for g in likes[a]],
        "author_steamid bigint, app_id bigint",
    )
    assert_same_rows(
        suggestions.generate_recommendations(df, groups=4, passes=2)
        .drop("app_id")
        .collect(),
        expected,
    )


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_author_clusters_are_compact_and_keep_unscaled_features(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_sorted_rows(queries.author_segments(spark, data_dir))
    features_sql = """SELECT steam_id, ln(1 + count(*)), avg(recommended::INT),
                         ln(1 + greatest(avg(author_playtime_forever), 0)),
                         ln(1 + greatest(max(author_num_games_owned), 0))
                  FROM result GROUP BY steam_id"""
    assert_same_rows(
        [row[:5] for row in rows],
        run_reference_sql(data_dir, "clean_reviews", features_sql),
    )

    points, clusters = np.array([row[1:5] for row in rows]), np.array(
        [row[5] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == set(range(5))
    distances = np.array(
        [
            ((points - points[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.95
    assert np.choose(clusters, distances).sum() <= 0.6 * (points**2).sum()


def test_forecast_is_flat_for_steady_game_and_zero_for_inactive_game(spark):
    month_timestamps = [
        NEW_YEAR_2020 + 14 * DAY + 30 * DAY * month for month in range(12)
    ]
    events = [(1, ts) for ts in month_timestamps * 4] + [(2, month_timestamps[0])] * 8
    rows = [
        review(row_no, app_id=game, timestamp_created=ts)
        for row_no, (game, ts) in enumerate(events)
    ]
    predictions = collect_sorted_rows(
        forecasts.forecast_reviews(make_df(spark, "game_reviews", rows))
    )
    assert [
        (game, str(month), horizon) for game, month, horizon, *_ in predictions
    ] == [
        (game, f"2021-0{horizon}-01", horizon)
        for game in (1, 2)
        for horizon in (1, 2, 3)
    ]
    assert [row[3] for row in predictions] == pytest.approx([4] * 3 + [0] * 3, abs=0.01)
    assert [row[4] for row in predictions] == pytest.approx([2] * 3 + [0] * 3, abs=0.01)


def test_forecast_is_robust_to_outlier_timestamps_and_partial_month(spark, sample_data):
    reviews = materialize(
        InputTables(spark, sample_data).reviews.select("app_id", "timestamp_created")
    )

    def forecast_first_month(df, **options) -> tuple[str, float]:
        month, total = collect_sorted_rows(
            forecasts.forecast_reviews(df, **options)
            .groupBy("month")
            .sum("expected_reviews")
        )[0]
        return str(month), total

    month, total = forecast_first_month(reviews)
    assert month == "2021-02-01"
    query_rows = (
        queries.forecast_game_reviews(spark, sample_data)
        .filter("months_ahead = 1")
        .collect()
    )
    assert sorted((row.app_id,) for row in query_rows) == collect_sorted_rows(
        reviews.select("app_id").distinct()
    )
    assert sum(row.expected_reviews for row in query_rows) == pytest.approx(total)
    for day in (397, 731):
        outlier_df = spark.sql(f"SELECT 1L, {NEW_YEAR_2020 + day * DAY}L")
        assert forecast_first_month(reviews.union(outlier_df)) == (
            month,
            pytest.approx(total, rel=0.02),
        )
    truncated = forecast_first_month(
        reviews.filter(col("timestamp_created") < NEW_YEAR_2020 + 381 * DAY)
    )
    assert truncated == ("2021-01-01", pytest.approx(total, rel=0.05))
    assert forecast_first_month(reviews, as_of=date(2021, 1, 16)) == (
        truncated[0],
        pytest.approx(truncated[1]),
    )


def test_forecast_beats_naive_baseline_on_holdout_months(spark, sample_data):
    november_2020 = NEW_YEAR_2020 + 305 * DAY
    train_df = InputTables(spark, sample_data).reviews.filter(
        col("timestamp_created") < november_2020
    )
    trend = run_reference_sql(
        sample_data,
        "game_monthly_trend",
        "SELECT app_id, month::TEXT, reviews FROM result",
    )
    actual = Counter(
        {(game, month): review_count for game, month, review_count in trend}
    )
    predictions = forecasts.forecast_reviews(train_df).collect()
    error = sum(
        abs(row.expected_reviews - actual[row.app_id, str(row.month)])
        for row in predictions
    )
    assert error < sum(
        abs(actual[row.app_id, "2020-10-01"] - actual[row.app_id, str(row.month)])
        for row in predictions
    )
