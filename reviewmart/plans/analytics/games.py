"""Scorecards and comparisons per game and per developer. All functions expect cleaned ``reviews``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, count_if, desc, explode

from reviewmart.functions.lists import first_item, distinct_items
from reviewmart.functions.measures import (
    game_name,
    is_free_copy,
    is_purchased,
    post_review_playtime_percent,
    fraction_where,
    was_edited,
)
from reviewmart.operators.joins import lookup, materialize_if_large
from reviewmart.operators.quantiles import exact_percentiles, rank_distinct_values
from reviewmart.operators.ranking import top_per_group
from reviewmart.plans.load.dimensions import ACQUISITION_FLAGS
from reviewmart.schemas import ROW_NO

PLAYTIME_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Additive totals that can be re-aggregated, and the ratios derived from their sums.
_TOTAL_AGGREGATES = (
    "count(*) AS reviews",
    "count_if(recommended) AS recommended",
    "sum(author_playtime_forever) AS playtime",
)
_RATIO_AGGREGATES = (
    "sum(recommended) / sum(reviews) AS recommended_share",
    "sum(playtime) / sum(reviews) AS avg_playtime",
)


def game_scorecard(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate both fact tables' measures per game. Playtime fact measures are null without a catalog entry."""
    playtime_aggs = {
        "purchased_reviews": count_if(is_purchased()),
        "free_reviews": count_if(is_free_copy()),
        "avg_playtime": avg("author_playtime_forever"),
        "avg_played_after_review": avg(post_review_playtime_percent()),
    }
    review_aggs = {
        "reviews": count("*"),
        "authors": count_distinct("author_steamid"),
        "recommended_share": fraction_where("recommended"),
        "edited_share": fraction_where(was_edited()),
    }
    per_game = reviews.groupBy("app_id").agg(
        *(expr.alias(name) for name, expr in {**review_aggs, **playtime_aggs}.items())
    )
    return per_game.join(catalog, "app_id", "left").select(
        "app_id",
        game_name().alias("name"),
        *review_aggs,
        *(
            F.expr(f"IF(name IS NULL, NULL, {measure}) AS {measure}")
            for measure in playtime_aggs
        ),
    )


def developer_scorecard(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate games, reviews, authors and playtime per developer, crediting all of a game's developers."""
    teams = catalog.select(
        "app_id",
        distinct_items("developers").alias("team"),
        first_item("developers").alias("lead"),
    )
    game_author_totals = reviews.groupBy("app_id", "author_steamid").agg(
        *map(F.expr, _TOTAL_AGGREGATES)
    )
    totals_with_teams = lookup(
        game_author_totals,
        materialize_if_large(teams),
        ["app_id"],
        spread_by="author_steamid",
    )
    # Reduce to one row per (developer, game) and (developer, author) so the distinct counts need no Expand step.
    game_row = "true, app_id, developer = lead"
    author_row = "false, author_steamid, false"
    entity_totals = (
        totals_with_teams.withColumn("developer", explode("team"))
        .selectExpr("*", f"stack(2, {game_row}, {author_row}) AS (is_game, id, leads)")
        .groupBy("developer", "is_game", "id", "leads")
        .agg(
            *(
                F.expr(f"sum(IF(is_game, {name}, 0)) AS {name}")
                for name in ("reviews", "recommended", "playtime")
            )
        )
    )
    return entity_totals.groupBy("developer").agg(
        F.expr("count_if(is_game) AS games"),
        F.expr("count_if(leads) AS lead_games"),
        F.expr("sum(reviews) AS reviews"),
        F.expr("count_if(NOT is_game) AS authors"),
        *map(F.expr, _RATIO_AGGREGATES),
    )


def acquisition_cube(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cube recommendation rate and playtime by language and acquisition flags; null keys mark totals."""
    dimensions = ["language", *ACQUISITION_FLAGS]
    renamed_reviews = reviews.withColumnRenamed(
        "written_during_early_access", "early_access"
    )
    per_game = renamed_reviews.groupBy("app_id", *dimensions).agg(
        *map(F.expr, _TOTAL_AGGREGATES)
    )
    matched = per_game.join(catalog.select("app_id"), "app_id")
    return matched.cube(*dimensions).agg(
        F.sum("reviews").alias("reviews"), *map(F.expr, _RATIO_AGGREGATES)
    )


def early_access_shift(reviews: DataFrame) -> DataFrame:
    """Compare early access and post-release metrics for games with reviews in both phases."""
    phases = {
        "early": "written_during_early_access",
        "released": "NOT written_during_early_access",
    }
    measures = {
        "reviews": "count(*)",
        "share": "avg(int(recommended))",
        "playtime": "avg(author_playtime_at_review)",
    }
    agg_exprs = [
        F.expr(f"{aggregate} FILTER (WHERE {condition}) AS {phase}_{measure}")
        for measure, aggregate in measures.items()
        for phase, condition in phases.items()
    ]
    return (
        reviews.groupBy("app_id")
        .agg(*agg_exprs)
        .filter("early_reviews > 0 AND released_reviews > 0")
    )


def language_gaps(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Compare a game's recommendation rate in each language with all others to detect localization problems.

    ``z_score`` is the two-proportion z-test statistic, or null if the reviews are all positive or all negative.
    Both samples must have at least ``min_reviews`` reviews.
    """
    per_language = reviews.groupBy("app_id", "language").agg(
        *map(F.expr, _TOTAL_AGGREGATES)
    )
    game_window = Window.partitionBy("app_id")
    comparisons = (
        per_language.withColumns(
            {
                f"all_{name}": F.sum(name).over(game_window)
                for name in ("reviews", "recommended")
            }
        )
        .selectExpr(
            "*",
            "all_reviews - reviews AS other_reviews",
            "all_recommended / all_reviews AS pooled",
        )
        .filter(f"least(reviews, other_reviews) >= {min_reviews}")
        .withColumn("share", F.expr("recommended / reviews"))
        .withColumn(
            "other_share", F.expr("(all_recommended - recommended) / other_reviews")
        )
    )
    z_score = "try_divide(share - other_share, sqrt(pooled * (1 - pooled) * (1 / reviews + 1 / other_reviews)))"
    return comparisons.selectExpr(
        "app_id",
        "language",
        "reviews",
        "other_reviews",
        "share",
        "other_share",
        f"{z_score} AS z_score",
    )


def top_helpful_reviews(reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each game's ``top_n`` positive and ``top_n`` negative reviews by helpful votes, with their full text."""
    columns = [ROW_NO, "author_steamid", "votes_helpful", "review_text"]
    helpful_reviews = reviews.filter("votes_helpful > 0")
    top_reviews = top_per_group(
        helpful_reviews,
        ["app_id", "recommended"],
        [desc("votes_helpful"), ROW_NO],
        top_n,
    )
    return top_reviews.select("app_id", "recommended", "place", *columns)


def playtime_percentiles(reviews: DataFrame) -> DataFrame:
    """Compute exact playtime quartiles and p95 per game, since a few heavy players skew the mean."""
    percentiles = exact_percentiles(
        reviews, "app_id", "author_playtime_forever", PLAYTIME_PERCENTILES
    )
    return percentiles.withColumnRenamed("total", "reviews")


def recommendation_by_playtime_decile(reviews: DataFrame) -> DataFrame:
    """Compute recommendation rate and post-review playtime by within-game decile of playtime at review."""
    ranked = rank_distinct_values(
        reviews,
        "app_id",
        "author_playtime_at_review",
        count_if("recommended").alias("recommended"),
        F.sum(post_review_playtime_percent()).alias("played_after"),
    )
    return ranked.groupBy(
        F.expr("CAST(1 + (10 * below) DIV total AS INT) AS decile")
    ).agg(
        F.expr("sum(equal) AS reviews"),
        F.expr("sum(recommended) / sum(equal) AS recommended_share"),
        F.expr("sum(played_after) / sum(equal) AS avg_played_after_review"),
    )
