"""Game recommendations from authors' likes (positive reviews).

Authors are clustered by taste. Each game has a score in each cluster: the probability that a like from that
cluster goes to the game. An author is recommended their cluster's top-ranked games, excluding those already liked.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lead,
    lit,
    posexplode,
    row_number,
    shiftright,
)

from reviewmart.operators.joins import fits_broadcast, lookup
from reviewmart.operators.ordered import number_rows, with_preceding_aggregates
from reviewmart.plans.learning.tastes import PRIOR_LIKES, fit_taste_clusters
from reviewmart.sources.scratch import materialize, materialize_with_metrics

# Authors with at most this many likes need only the top of the rankings, which can always be broadcast.
# Affects performance only.
_HEAVY_AUTHOR_THRESHOLD = 128


def split_likes(reviews: DataFrame, min_likes: int = 3) -> tuple[DataFrame, DataFrame]:
    """Split the games that each author recommends into a training set and a holdout set.

    The latest like of each author with at least ``min_likes`` likes is held out for evaluation.
    """
    key_columns = ["author_steamid", "app_id"]
    likes = (
        reviews.filter("recommended")
        .groupBy(*key_columns)
        .agg(F.min("timestamp_created").alias("second"))
    )
    author_window = Window.partitionBy("author_steamid").orderBy("second", "app_id")
    is_latest = lead(lit(False), default=True).over(author_window)
    is_held_out = is_latest & (row_number().over(author_window) >= min_likes)
    flagged = materialize(likes.select(*key_columns, is_held_out.alias("held_out")))
    training = flagged.filter(
        "NOT held_out OR author_steamid IS NULL OR app_id IS NULL"
    )
    return training.select(*key_columns), flagged.filter("held_out").select(
        *key_columns
    )


def generate_recommendations(
    likes: DataFrame, places: int = 10, groups: int = 32, passes: int = 5
) -> DataFrame:
    """Return each author's top ``places`` games among those liked by others but not yet by the author.

    :param groups: the number of taste clusters.
    :param passes: the number of expectation-maximisation iterations.
    """
    interactions, metrics = materialize_with_metrics(
        likes.selectExpr("author_steamid AS author", "app_id AS game"), likes=count("*")
    )
    shares = interactions.groupBy("game").agg(
        (count("*") / max(metrics["likes"], 1)).alias("share")
    )
    by_popularity = [-col("share"), shiftright("game", 20)]
    games = materialize(
        number_rows(shares, "position", order=["game"], blocks=by_popularity)
    )
    clustered_likes, counts, totals = fit_taste_clusters(
        interactions, games, groups, passes
    )
    max_likes = clustered_likes.agg(F.max("likes")).first()[0] or 0
    # Already liked games may fill the top of a ranking, so rank enough extra games to replace them.
    rankings = _rank_games_per_cluster(counts, totals, places + max_likes)
    if max_likes <= _HEAVY_AUTHOR_THRESHOLD or fits_broadcast(rankings):
        return _select_top_unseen_games(
            clustered_likes, broadcast(rankings), places, DataFrame.join
        )
    top_rankings = rankings.filter(col("position") < places + _HEAVY_AUTHOR_THRESHOLD)
    is_light_author = col("likes") <= _HEAVY_AUTHOR_THRESHOLD
    light_author_recs = _select_top_unseen_games(
        clustered_likes.filter(is_light_author),
        broadcast(top_rankings),
        places,
        DataFrame.join,
    )
    heavy_author_recs = _select_top_unseen_games(
        clustered_likes.filter(~is_light_author),
        rankings,
        places,
        partial(lookup, spread_by="author"),
    )
    return light_author_recs.unionByName(heavy_author_recs)


def compute_hit_rates(
    recommendations: DataFrame, held_out: DataFrame, places: int = 10
) -> DataFrame:
    """Compute the hit rate at k on the held-out likes, for each k from 1 to ``places``."""
    # Recommendations are already partitioned by author. BETWEEN keeps the game out of the join key,
    # which avoids another shuffle and sort.
    is_hit = expr(
        "held.author_steamid = made.author_steamid AND held.app_id BETWEEN made.app_id AND made.app_id"
    )
    joined = (
        held_out.hint("shuffle_hash")
        .alias("held")
        .join(recommendations.alias("made"), is_hit, "left")
    )
    hits_at_k_sql = ", ".join(
        f"count_if(place <= {rank + 1})" for rank in range(places)
    )
    counts = joined.selectExpr(
        "count(*) AS held_out_likes", f"array({hits_at_k_sql}) AS hits"
    ).filter("held_out_likes > 0")
    hits_at_k = counts.select(
        "held_out_likes", posexplode("hits").alias("position", "hits")
    )
    return hits_at_k.selectExpr(
        "position + 1 AS places",
        "held_out_likes",
        "hits",
        "hits / held_out_likes AS hit_rate",
    )


def _select_top_unseen_games(
    clustered_likes: DataFrame,
    rankings: DataFrame,
    places: int,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Return the top ``places`` games in each author's cluster ranking, excluding games they already like."""
    ranked_likes = join_fn(
        clustered_likes, rankings.drop("score"), ["taste", "game"], "left"
    )
    authors = ranked_likes.groupBy("author").agg(
        F.max("taste").alias("taste"), collect_list("position").alias("taken")
    )
    unseen_positions_sql = f"slice(array_except(sequence(0L, size(taken) + {places}L), taken), 1, {places})"
    unseen_positions = authors.selectExpr(
        "author", "taste", f"posexplode({unseen_positions_sql}) AS (ahead, position)"
    )
    top_games = join_fn(unseen_positions, rankings, ["taste", "position"], "inner")
    return top_games.selectExpr(
        "author AS author_steamid", "ahead + 1 AS place", "game AS app_id", "score"
    )


def _rank_games_per_cluster(
    counts: DataFrame, totals: list[float], top_n: int
) -> DataFrame:
    """Return the ``top_n`` games per ``taste`` with their ``position``, by descending score and then ascending id.

    Games are first counted in narrow score buckets, so only buckets that overlap the top ``top_n`` need sorting.
    """
    score = expr(f"count + {PRIOR_LIKES} * share") / (
        lit(totals)[col("taste")] + PRIOR_LIKES
    )
    scored = counts.select(
        "game", "share", posexplode("counts").alias("taste", "count")
    )
    scored = scored.select("taste", "game", score.alias("score")).withColumn(
        "band", expr("floor(-ln(score) * 256)")
    )
    bucket_sizes = scored.groupBy("taste", "band").count()
    bucket_offsets = with_preceding_aggregates(
        bucket_sizes,
        within=["taste"],
        order=["band"],
        blocks=[],
        sums={"ahead": col("count")},
    )
    cutoffs = (
        bucket_offsets.filter(col("ahead") < top_n)
        .groupBy("taste")
        .agg(F.max("band").alias("last_band"))
    )
    rankings = with_preceding_aggregates(
        materialize(
            scored.join(broadcast(cutoffs), "taste").filter("band <= last_band")
        ),
        within=["taste"],
        order=["game"],
        blocks=[col("band"), -col("score"), shiftright("game", 20)],
        sums={"position": lit(1)},
    )
    return materialize(
        rankings.filter(col("position") < top_n).select(
            "taste", "position", "game", "score"
        )
    )
