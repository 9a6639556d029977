"""Predict a review's recommendation, helpfulness and post-review playtime.

Each model trains on cleaned reviews created before ``cutoff`` and scores the rest, whose labels
are held out. Games, authors and languages are target-encoded from the training rows and joined
as one numeric feature each, so the fitted model stays small regardless of their cardinality.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, expr, lit

from reviewmart.operators.joins import join_lookup_tables, materialize_if_large
from reviewmart.schemas import ROW_NO
from reviewmart.sources.scratch import materialize, materialize_with_metrics

# 2020-01-01 00:00:00 UTC in epoch seconds.
DEFAULT_CUTOFF = 1_577_836_800

_NUM_FOLDS = 10
# Target encoding smoothing: shrink each key's mean towards the global mean with this many pseudo-observations.
_PRIOR_ROWS = 10


def log1p_sql(value_sql: str) -> str:
    """Return SQL for ``ln(1 + value_sql)``, clamping negative inputs to 0."""
    return f"log1p(greatest({value_sql}, 0))"


_REVIEW_TIME_FEATURES = (
    log1p_sql("author_playtime_at_review"),
    f"pow({log1p_sql('author_playtime_at_review')} - 6, 2)",
    log1p_sql("author_num_games_owned"),
    log1p_sql("author_num_reviews"),
    "steam_purchase",
    "received_for_free",
    "written_during_early_access",
)


def predict_recommendation(
    reviews: DataFrame, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the ``probability`` of a positive review from game, language, playtime and acquisition features."""
    predictions = _classify(
        reviews, "recommended", _REVIEW_TIME_FEATURES, ["app_id", "language"], cutoff
    )
    return predictions.selectExpr(ROW_NO, "outcome = 1 AS recommended", "probability")


def predict_helpful_review(
    reviews: DataFrame, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the ``probability`` of a helpful vote without reader feedback. Requires a ``text_length`` column."""
    features = (
        *_REVIEW_TIME_FEATURES,
        log1p_sql("text_length"),
        log1p_sql("author_playtime_forever"),
        "recommended",
        "timestamp_updated != timestamp_created",
    )
    predictions = _classify(
        reviews,
        "votes_helpful > 0",
        features,
        ["app_id", "language", "author_steamid"],
        cutoff,
    )
    return predictions.selectExpr(ROW_NO, "outcome = 1 AS helpful", "probability")


def predict_post_review_play(
    reviews: DataFrame, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Return ``actual`` and ``predicted`` log minutes played after a review, using features known at review time."""
    target = log1p_sql("author_playtime_forever - author_playtime_at_review")
    features = (*_REVIEW_TIME_FEATURES, "recommended")
    train, test, constant_prediction = _prepare_train_test_data(
        reviews, target, features, ["app_id", "language"], cutoff
    )
    if constant_prediction is None:
        # The normal equation solver fits in one pass; a small L2 penalty keeps it solvable with constant features.
        predictions = (
            LinearRegression(solver="normal", regParam=1e-4).fit(train).transform(test)
        )
    else:
        predictions = test.withColumn("prediction", lit(constant_prediction))
    return predictions.selectExpr(
        ROW_NO, "outcome AS actual", "prediction AS predicted"
    )


def _classify(
    reviews: DataFrame,
    target: str,
    features: Sequence[str],
    keys: Sequence[str],
    cutoff: int,
) -> DataFrame:
    train, test, constant_prediction = _prepare_train_test_data(
        reviews, target, features, keys, cutoff
    )
    if constant_prediction is not None:
        return test.withColumn("probability", lit(constant_prediction))
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(train)
    return model.transform(test).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def _prepare_train_test_data(
    reviews: DataFrame,
    target: str,
    features: Sequence[str],
    keys: Sequence[str],
    cutoff: int,
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return train and test sets with feature vectors, or with a constant prediction if training labels do not vary."""
    dataset, label_stats = materialize_with_metrics(
        reviews.selectExpr(
            ROW_NO,
            *keys,
            f"array({', '.join(f'double({feature})' for feature in features)}) AS inputs",
            f"double({target}) AS outcome",
            f"IF(timestamp_created < {cutoff}, double({target}), NULL) AS label",
            f"IF(timestamp_created < {cutoff}, pmod(hash({ROW_NO}), {_NUM_FOLDS}), -1) AS fold",
        ),
        mean=avg("label"),
        varies=F.min("label") < F.max("label"),
    )
    if not label_stats["varies"]:
        return (
            dataset.filter("fold >= 0"),
            dataset.filter("fold < 0"),
            0.5 if label_stats["mean"] is None else label_stats["mean"],
        )
    encodings = [
        (
            materialize_if_large(
                _out_of_fold_target_encoding(dataset, key, label_stats["mean"])
            ),
            [key, "fold"],
        )
        for key in keys
    ]
    feature_array = concat("inputs", array(*(f"{key}_effect" for key in keys)))
    encoded = join_lookup_tables(dataset, encodings, spread_by=ROW_NO, stored=True)
    materialized = materialize(
        encoded.select(
            ROW_NO, "outcome", "label", "fold", feature_array.alias("features")
        )
    )
    vectorized = materialized.withColumn("features", array_to_vector("features"))
    return vectorized.filter("fold >= 0"), vectorized.filter("fold < 0"), None


def _out_of_fold_target_encoding(
    dataset: DataFrame, key: str, global_mean: float
) -> DataFrame:
    """Compute the smoothed offset from ``global_mean`` per key and fold, using only other folds to avoid target leakage."""
    fold_stats = dataset.groupBy(key, "fold").agg(
        expr(f"coalesce(sum(label - {global_mean}D), 0) AS excess"),
        count("label").alias("labelled"),
    )
    key_window = Window.partitionBy(key)
    residual_sum = F.sum("excess").over(key_window) - col("excess")
    label_count = F.sum("labelled").over(key_window) - col("labelled")
    return fold_stats.select(
        key, "fold", (residual_sum / (label_count + _PRIOR_ROWS)).alias(f"{key}_effect")
    )
