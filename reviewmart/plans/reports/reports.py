"""The eleven standard reports. Each takes a source of :class:`~reviewmart.plans.reports.totals.Totals`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit, raise_error

from reviewmart.functions.lists import split_tags
from reviewmart.functions.measures import exact_percent, float_percent
from reviewmart.operators.ranking import top_per_group
from reviewmart.plans.reports.totals import Totals


def playtime_by_genre(totals: Totals) -> DataFrame:
    """Compute the mean total playtime per subgenre of each game's first genre item."""
    return _playtime_by_tag(totals, "genre")


def playtime_by_category(totals: Totals) -> DataFrame:
    """Compute the mean total playtime per subcategory of each game's first category item."""
    return _playtime_by_tag(totals, "category")


def _playtime_by_tag(totals: Totals, dimension: str) -> DataFrame:
    """Average playtime per tag over reviews, not games. A tag listed twice in an item counts its reviews twice."""
    per_tag = totals.playtime_by(dimension).select(
        explode(split_tags("name")).alias(f"sub{dimension}_name"), "playtime", "reviews"
    )
    return per_tag.groupBy(f"sub{dimension}_name").agg(
        expr(f"sum(playtime) / sum(reviews) AS avg_playtime_per_sub{dimension}")
    )


def playtime_by_developer(totals: Totals) -> DataFrame:
    """Compute the mean total playtime per first-listed developer."""
    return totals.playtime_by("developer").selectExpr(
        "name AS developer", "playtime / reviews AS average"
    )


def sentiment_percentages() -> list[Column]:
    """Build the positive and negative percentage columns from the ``recommended`` and ``reviews`` counts."""
    recommended = col("recommended")
    reviews = col("reviews")
    return [
        float_percent(recommended, reviews).alias("positive_percentage"),
        float_percent(reviews - recommended, reviews).alias("negative_percentage"),
    ]


def sentiment_by_language(totals: Totals) -> DataFrame:
    """Compute the percentages of positive and negative reviews per language."""
    return totals.verdicts_by_language().select("language", *sentiment_percentages())


def vote_summary(totals: Totals) -> DataFrame:
    """Count the reviews voted helpful, funny or both. For empty input, every column but the total is null."""
    counts = totals.votes().selectExpr(
        "count(*) AS total_reviews",
        "sum(CAST(votes_helpful > 0 AS INT)) AS reviews_with_helpful_votes",
        "sum(CAST(votes_funny > 0 AS INT)) AS reviews_with_funny_votes",
        "sum(CAST(votes_helpful > 0 AND votes_funny > 0 AS INT)) AS reviews_with_both_votes",
    )

    def with_percent(count_col: str, percent_col: str) -> list[Column]:
        return [
            col(count_col),
            exact_percent(col(count_col), col("total_reviews")).alias(percent_col),
        ]

    return counts.select(
        "total_reviews",
        *with_percent("reviews_with_helpful_votes", "percentage_helpful_reviews"),
        *with_percent("reviews_with_funny_votes", "percentage_funny_reviews"),
        *with_percent("reviews_with_both_votes", "percentage_both_votes"),
    )


def reviews_by_acquisition(
    totals: Totals, paired: bool = True, wide: bool = False
) -> DataFrame:
    """Count reviews of purchased and free copies for each game with a catalog entry.

    The counts match a many-to-many join of each game's playtime facts and review facts. Multiplying each
    raw count by the game's review count avoids running that join. ``paired=False`` returns the raw counts.

    At about three billion reviews for one game, the product overflows ``bigint`` and the report
    fails. With ``wide``, the counts are ``decimal(38,0)``, which cannot overflow.
    """

    def compute_pair_count(count_col: str) -> Column:
        decimal_count = expr(
            f"CAST(CAST({count_col} AS DECIMAL(19, 0)) * {'reviews' if paired else 1} AS DECIMAL(38, 0))"
        )
        overflow_error = raise_error(
            lit("a paired count does not fit a bigint; ask for wide counts")
        )
        return (
            decimal_count
            if wide
            else coalesce(decimal_count.try_cast("bigint"), overflow_error)
        )

    return totals.matched_games().select(
        col("id").alias("id_game"),
        col("name").alias("game_name"),
        compute_pair_count("purchased").alias("steam_purchase_reviews"),
        compute_pair_count("free").alias("received_free_reviews"),
    )


def top_post_review_play(totals: Totals, top_n: int = 10) -> DataFrame:
    """Return the top games by post-review playtime percentage, with their recommendation percentage."""
    game_metrics = totals.matched_games().select(
        "id",
        col("name").alias("game_name"),
        F.round("played_after", 2).alias("avg_percentage_played_after_review"),
        _recommendation_percentage(),
    )
    return game_metrics.orderBy(desc("avg_percentage_played_after_review"), "id").limit(
        top_n
    )


def reviews_per_year(totals: Totals) -> DataFrame:
    """Count the reviews written in each year."""
    return totals.reviews_by_year().selectExpr(
        "year AS year_review", "reviews AS total_reviews"
    )


def top_game_per_year(totals: Totals) -> DataFrame:
    """Return the most reviewed game per year, with ties. Games are grouped by name, including ``Unknown``."""
    yearly_counts = totals.reviews_by_game_and_year().selectExpr(
        "year", "name", "reviews AS total_reviews"
    )
    return top_per_group(
        yearly_counts, ["year"], [desc("total_reviews")], 1, with_ties=True
    ).drop("place")


def game_monthly_reviews(totals: Totals, game: str, year: int) -> DataFrame:
    """Count reviews per month for one game name and year, omitting months with no reviews."""
    monthly_counts = totals.game_verdicts_by_month(game, year)
    return monthly_counts.selectExpr(
        "name",
        "year AS year_review",
        "month AS month_review",
        "reviews AS total_reviews",
    )


def game_recommendation(totals: Totals, game: str, year: int) -> DataFrame:
    """Compute the recommendation percentage and review count for one game name and year; empty if no reviews match."""
    monthly_counts = totals.game_verdicts_by_month(game, year)
    yearly_counts = monthly_counts.groupBy("name", "year").agg(
        F.sum("reviews").alias("reviews"), F.sum("recommended").alias("recommended")
    )
    return yearly_counts.select(
        "name",
        "year",
        _recommendation_percentage(),
        col("reviews").alias("total_reviews"),
    )


def _recommendation_percentage() -> Column:
    return exact_percent(col("recommended"), col("reviews")).alias(
        "recommendation_percentage"
    )
