"""Review trends. Windows run on daily or monthly totals, so the date range bounds their size, not data volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    expr,
    grouping_id,
    lag,
    lead,
    lit,
    posexplode,
    rank,
    row_number,
    try_divide,
)

from reviewmart.functions.lists import first_item_tags
from reviewmart.functions.times import (
    epoch_day,
    epoch_month,
    month_start,
    utc_date,
    utc_year,
)


def calendar_rollup(reviews: DataFrame) -> DataFrame:
    """Compute exact counts of reviews, distinct authors and distinct games by day, month, year and overall.

    Each author or game is counted on its first active day in a period, so only daily totals need to be rolled up.
    """
    entity_events = reviews.select(
        utc_date("timestamp_created").alias("date"),
        "recommended",
        expr("stack(2, true, author_steamid, false, app_id) AS (is_author, member)"),
    )
    daily_activity = entity_events.groupBy("is_author", "member", "date").agg(
        count_if("is_author").alias("reviews"),
        expr("count_if(is_author AND recommended) AS recommended"),
    )
    # Number of rollup levels (day, month, year, overall) at which this date is the entity's first occurrence.
    new_levels_sql = """CASE WHEN before IS NULL THEN 4 WHEN year(before) < year(date) THEN 3
                     WHEN month(before) < month(date) THEN 2 ELSE 1 END AS new_in"""
    daily_totals = (
        daily_activity.withColumn(
            "before",
            lag("date").over(Window.partitionBy("is_author", "member").orderBy("date")),
        )
        .groupBy("date", "is_author", expr(new_levels_sql))
        .agg(
            count("*").alias("members"),
            *(F.sum(name).alias(name) for name in ("reviews", "recommended")),
        )
        .selectExpr(
            "*", "year(date) AS year", "month(date) AS month", "day(date) AS day"
        )
    )

    def count_distinct_entities(condition: str) -> Column:
        per_level = [
            expr(f"sum(IF({condition} AND new_in > {level}, members, 0))")
            for level in range(4)
        ]
        return array(*per_level)[bit_count(grouping_id())]

    totals = daily_totals.rollup("year", "month", "day").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("recommended").alias("recommended_reviews"),
        count_distinct_entities("is_author").alias("authors"),
        count_distinct_entities("NOT is_author").alias("games"),
    )
    return totals.selectExpr(
        """CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN 'year' WHEN day IS NULL THEN 'month'
                ELSE 'day' END AS level""",
        "IF(year IS NULL, 'all', concat_ws('-', year, lpad(month, 2, '0'), lpad(day, 2, '0'))) AS period",
        "* EXCEPT (year, month, day)",
    )


def genre_share_by_year(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each subgenre's yearly share of catalog-matched reviews, rank and year-over-year growth."""
    per_game = (
        reviews.groupBy("app_id", utc_year("timestamp_created").alias("year"))
        .count()
        .join(catalog, "app_id")
    )
    # Every game has at least one subgenre, so summing position 0 gives the yearly total in the same pass.
    exploded = per_game.select(
        "year",
        "count",
        posexplode(first_item_tags("genres")).alias("position", "subgenre"),
    )
    totals = exploded.groupBy("year", "subgenre").agg(
        expr("sum(count) AS reviews"),
        expr("sum(IF(position = 0, count, 0)) AS counted_once"),
    )
    year_window = Window.partitionBy("year")
    previous_year_window = (
        Window.partitionBy("subgenre").orderBy("year").rangeBetween(-1, -1)
    )
    return totals.select(
        "year",
        "subgenre",
        "reviews",
        (col("reviews") / F.sum("counted_once").over(year_window)).alias("share"),
        rank().over(year_window.orderBy(desc("reviews"))).alias("year_rank"),
        (col("reviews") / F.sum("reviews").over(previous_year_window)).alias("growth"),
    )


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """Return ``reviews`` and ``recommended`` counts per game and ``month_no``, omitting months with no reviews."""
    by_game_month = reviews.groupBy(
        "app_id", epoch_month("timestamp_created").alias("month_no")
    )
    return by_game_month.agg(
        count("*").alias("reviews"), count_if("recommended").alias("recommended")
    )


def game_monthly_trend(reviews: DataFrame, rolling_months: int = 3) -> DataFrame:
    """Build a gap-filled monthly series per game with running totals and rolling and cumulative recommendation rates."""
    window = Window.partitionBy("app_id").orderBy("month_no")
    monthly_series = (
        monthly_review_counts(reviews)
        .withColumn("until", coalesce(lead("month_no").over(window) - 1, "month_no"))
        .selectExpr(
            "app_id",
            "reviews",
            "recommended",
            "posexplode(sequence(month_no, until)) AS (gap, month_no)",
        )
        .withColumns(
            {
                name: expr(f"IF(gap = 0, {name}, 0)")
                for name in ("reviews", "recommended")
            }
        )
    )
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    rolling = window.rowsBetween(1 - rolling_months, 0)
    review_sum = F.sum("reviews")
    recommended_sum = F.sum("recommended")
    return monthly_series.select(
        "app_id",
        month_start("month_no").alias("month"),
        "reviews",
        review_sum.over(cumulative).alias("reviews_to_date"),
        (recommended_sum.over(cumulative) / review_sum.over(cumulative)).alias(
            "share_to_date"
        ),
        try_divide(recommended_sum.over(rolling), review_sum.over(rolling)).alias(
            "recent_share"
        ),
    )


def negative_review_bursts(
    reviews: DataFrame,
    min_negative: int = 5,
    spike_factor: int = 4,
    baseline_days: int = 28,
) -> DataFrame:
    """Find runs of days when a game's negative reviews reach ``min_negative`` and ``spike_factor`` times the trailing mean."""
    daily_counts = reviews.groupBy(
        "app_id", epoch_day("timestamp_created").alias("day")
    ).agg(count("*").alias("reviews"), count_if(~col("recommended")).alias("negative"))
    window = Window.partitionBy("app_id").orderBy("day")
    baseline = coalesce(
        F.sum("negative").over(window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    burst_days = (
        daily_counts.withColumn("baseline", baseline)
        .filter(
            f"negative >= {min_negative} AND negative * {baseline_days} >= {spike_factor} * baseline"
        )
        .withColumn("run", col("day") - row_number().over(window))
    )
    bursts = burst_days.groupBy("app_id", "run").agg(
        date_from_unix_date(F.min("day")).alias("first_day"),
        date_from_unix_date(F.max("day")).alias("last_day"),
        F.sum("negative").alias("negative_reviews"),
        F.sum("reviews").alias("reviews"),
    )
    return bursts.drop("run")
