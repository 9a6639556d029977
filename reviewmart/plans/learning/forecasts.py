"""Forecast each game's monthly review count using exponential smoothing.

A game's level is the mean of its monthly counts since the first review, weighted by ``retention ** age``.
Months with no reviews contribute only to the sum of weights, which has a closed form, so the level
takes a single aggregation over the months with reviews. Most games have too few reviews to fit their
own trend or retention factor, so one global factor is selected by backtesting on recent months.
"""

from bisect import bisect_left
from calendar import monthrange
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
)

from reviewmart.functions.times import epoch_day, month_start
from reviewmart.sources.scratch import materialize

# 0 gives a naive last-month forecast; values near 1 approach the mean of all months.
RETENTION_FACTORS = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 0.99)
_NUM_BACKTESTS = 3

_EPOCH = date(1970, 1, 1)
# The window for measuring the review rate, and the gap (in mean inter-arrival times) that marks an export's end.
_RATE_WINDOW_DAYS = 90
_GAP_THRESHOLD_FACTOR = 5


def forecast_reviews(
    reviews: DataFrame, months_ahead: int = 3, as_of: date | None = None
) -> DataFrame:
    """Forecast each game's ``expected_reviews`` for the months following the last complete month.

    Only reviews created before ``as_of`` are used; it defaults to the result of :func:`estimate_export_cutoff`.
    A trailing partial month is pooled with the last complete month, in proportion to the fraction elapsed.
    ``usual_deviation`` is the standard deviation of the game's complete months under the same weights, floored at
    the Poisson standard deviation.
    """
    history, last_month, exposure = _build_monthly_history(reviews, as_of)
    best_trial = (
        _compute_backtest_errors(history, last_month, months_ahead)
        .orderBy("mean_absolute_error", "retention")
        .first()
    )
    retention = (
        RETENTION_FACTORS[len(RETENTION_FACTORS) // 2]
        if best_trial is None
        else best_trial.retention
    )
    model_input = history.withColumns(
        {"origin": lit(last_month), "retention": lit(retention)}
    )
    level = _exponentially_weighted_mean("reviews", exposure)
    variance = greatest(
        _exponentially_weighted_mean("pow(reviews, 2)")
        - _exponentially_weighted_mean("reviews") ** 2,
        level,
    )
    levels = model_input.groupBy("app_id", "origin", "retention").agg(
        level.alias("expected_reviews"), sqrt(variance).alias("usual_deviation")
    )
    forecasts = levels.withColumn(
        "months_ahead", expr(f"explode(sequence(1, {months_ahead}))")
    )
    month = month_start(col("origin") + col("months_ahead"))
    return forecasts.select(
        "app_id",
        month.alias("month"),
        "months_ahead",
        "expected_reviews",
        "usual_deviation",
    )


def backtest_forecasts(
    reviews: DataFrame, months_ahead: int = 3, as_of: date | None = None
) -> DataFrame:
    """Return rolling-origin backtest errors for each ``retention``, averaged over games and complete months."""
    history, last_month, _ = _build_monthly_history(reviews, as_of)
    return _compute_backtest_errors(history, last_month, months_ahead)


def estimate_export_cutoff(reviews_per_day: dict[int, int]) -> date:
    """Estimate the first day not covered by an export, ignoring future-dated outliers.

    The latest 1% of reviews may be outliers, so scan forward from just before them until a gap that is long
    relative to the review rate. If the rest of the month is within the gap threshold, treat the month as complete.
    """
    days = sorted(reviews_per_day, reverse=True)
    if not days:
        return _EPOCH
    cumulative_counts = list(accumulate(reviews_per_day[day] for day in days))
    last_day = days[
        min(
            bisect_left(cumulative_counts, cumulative_counts[-1] // 100 + 2),
            len(days) - 1,
        )
    ]
    max_gap = (
        _GAP_THRESHOLD_FACTOR
        * _RATE_WINDOW_DAYS
        // sum(
            reviews_per_day.get(last_day - lag, 0) for lag in range(_RATE_WINDOW_DAYS)
        )
    )
    for day in reversed(days):
        if last_day < day <= last_day + max_gap + 1:
            last_day = day
    return max(
        _EPOCH + timedelta(last_day + 1),
        (_EPOCH + timedelta(last_day + max_gap + 1)).replace(day=1),
    )


def _build_monthly_history(
    reviews: DataFrame, as_of: date | None
) -> tuple[DataFrame, int, float]:
    """Return monthly counts per game before ``as_of``, the last complete month, and the elapsed fraction of the next."""
    daily_counts = materialize(
        reviews.groupBy("app_id", epoch_day("timestamp_created").alias("day")).count()
    )
    as_of = as_of or estimate_export_cutoff(
        dict(daily_counts.groupBy("day").sum("count").collect())
    )
    observed = daily_counts.filter(col("day") < (as_of - _EPOCH).days).withColumn(
        "date", date_from_unix_date("day")
    )
    by_game_month = observed.groupBy(
        "app_id", expr("(year(date) - 1970) * 12 + month(date) - 1 AS month_no")
    )
    exposure = (as_of.day - 1) / monthrange(as_of.year, as_of.month)[1]
    return (
        by_game_month.agg(F.sum("count").alias("reviews")),
        (as_of.year - 1970) * 12 + as_of.month - 2,
        exposure,
    )


def _exponentially_weighted_mean(value_sql: str, exposure: float = 0.0) -> Column:
    """Aggregate a game's months into the weighted mean of ``value_sql`` as of ``exposure`` months after ``origin`` ends."""
    weight = "pow(retention, greatest(origin - month_no, 0))"
    weighted_sum = f"sum({value_sql} * {weight}) FILTER (WHERE month_no < origin + 1 + {exposure}D)"
    total_weight = f"(1 - pow(retention, origin - min(month_no) + 1)) / (1 - retention) + {exposure}D"
    return expr(f"{weighted_sum} / greatest({total_weight}, 1)")


def _compute_backtest_errors(
    history: DataFrame, last_month: int, months_ahead: int
) -> DataFrame:
    origins = [last_month - months_ahead * (fold + 1) for fold in range(_NUM_BACKTESTS)]
    trials = history.withColumn("origin", explode(lit(origins))).withColumn(
        "retention", explode(lit(list(RETENTION_FACTORS)))
    )
    actuals = [
        expr(f"sum(IF(month_no = origin + {step + 1}, reviews, 0))")
        for step in range(months_ahead)
    ]
    forecasts = trials.groupBy("app_id", "origin", "retention").agg(
        _exponentially_weighted_mean("reviews").alias("level"),
        array(*actuals).alias("actuals"),
    )
    comparisons = forecasts.filter("level IS NOT NULL").selectExpr(
        "retention", "level", "explode(actuals) AS actual"
    )
    return comparisons.groupBy("retention").agg(
        count("*").alias("forecasts"),
        expr("avg(abs(level - actual)) AS mean_absolute_error"),
        expr("avg(level - actual) AS bias"),
    )
