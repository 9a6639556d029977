"""Review author profiles and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from reviewmart.functions.times import epoch_month, month_start, utc_timestamp
from reviewmart.schemas import ROW_NO


def author_profile(reviews: DataFrame) -> DataFrame:
    """Return one row per author with activity, recommendations, main language and games owned at the latest review."""
    # Grouping sets aggregate each author's reviews by language and by game in one pass. Game rows have a null language.
    grouping_sets = [["author_steamid", "language"], ["author_steamid", "app_id"]]
    subtotals = reviews.groupingSets(
        grouping_sets, "author_steamid", "language", "app_id"
    ).agg(
        count("*").alias("reviews"),
        count_if("recommended").alias("recommended_reviews"),
        F.sum("votes_helpful").alias("votes_helpful"),
        F.min("timestamp_created").alias("earliest"),
        F.max(struct("timestamp_created", ROW_NO, "author_num_games_owned")).alias(
            "latest"
        ),
    )
    sum_cols = ("reviews", "recommended_reviews", "votes_helpful")
    per_author = subtotals.groupBy("author_steamid").agg(
        *(
            expr(f"sum({name}) FILTER (WHERE language IS NOT NULL) AS {name}")
            for name in sum_cols
        ),
        count("app_id").alias("games"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        expr(
            "min_by(language, struct(-reviews, language)) FILTER (WHERE language IS NOT NULL) AS main_language"
        ),
    )
    return per_author.select(
        "author_steamid",
        "reviews",
        "games",
        "recommended_reviews",
        "votes_helpful",
        utc_timestamp("earliest").alias("first_review"),
        utc_timestamp("latest.timestamp_created").alias("last_review"),
        "main_language",
        col("latest.author_num_games_owned").alias("games_owned"),
    )


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly active authors and retention for each cohort, defined by the month of the first review."""
    author_months = reviews.select(
        "author_steamid", epoch_month("timestamp_created").alias("month_no")
    ).distinct()
    cohorts = (
        author_months.withColumn(
            "cohort_no", F.min("month_no").over(Window.partitionBy("author_steamid"))
        )
        .groupBy("cohort_no", "month_no")
        .agg(count("*").alias("active_authors"))
        # Every author is active in their first month, so the maximum monthly count is the cohort size.
        .withColumn(
            "cohort_authors",
            F.max("active_authors").over(Window.partitionBy("cohort_no")),
        )
    )
    return cohorts.select(
        month_start("cohort_no").alias("cohort"),
        expr("month_no - cohort_no AS months_since"),
        "active_authors",
        "cohort_authors",
        expr("active_authors / cohort_authors AS retention"),
    )
