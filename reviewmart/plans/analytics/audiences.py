"""Relationships between games based on shared review authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, shiftright, sqrt, struct

from reviewmart.operators.communities import detect_communities
from reviewmart.operators.cooccurrence import top_cooccurring_items
from reviewmart.operators.joins import lookup, join_lookup_tables, materialize_if_large
from reviewmart.operators.linear import AffineMap, solve_fixed_point
from reviewmart.operators.ordered import with_preceding_aggregates
from reviewmart.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)


def co_reviewed_games(
    reviews: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the games that share the most authors with each game, and the Jaccard index of the two audiences."""
    audience = materialize(
        reviews.selectExpr("author_steamid AS basket", "app_id AS item").distinct()
    )
    author_counts = materialize_if_large(
        audience.groupBy("item").agg(count("*").alias("authors"))
    )
    lookups = [
        (author_counts, ["item"]),
        (author_counts.toDF("partner", "partner_authors"), ["partner"]),
    ]
    return join_lookup_tables(
        top_cooccurring_items(audience, top_n, min_shared), lookups, spread_by="item"
    ).selectExpr(
        "item AS app_id",
        "place",
        "partner AS other_app_id",
        "shared AS shared_authors",
        "shared / (authors + partner_authors - shared) AS jaccard",
    )


def count_game_transitions(reviews: DataFrame) -> DataFrame:
    """Return materialized counts (``weight``) of authors who first reviewed ``target`` right after ``source``.

    ``source`` is null for an author's first game, so a game's incoming weights sum to its number of authors.
    """
    first_reviews = reviews.groupBy("author_steamid", "app_id").agg(
        F.min("timestamp_created").alias("second")
    )
    transitions = with_preceding_aggregates(
        first_reviews,
        within=["author_steamid"],
        order=["second", "app_id"],
        blocks=[shiftright("second", 16)],
        large_in=reviews,
        maxima={"previous": struct("second", "app_id")},
    )
    by_edge = transitions.groupBy(
        col("previous.app_id").alias("source"), col("app_id").alias("target")
    )
    return materialize(by_edge.agg(count("*").alias("weight")))


def game_flow_rank(reviews: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over the graph of author transitions between games.

    Teleportation and dangling nodes both distribute rank uniformly, so they only scale the solution of
    ``score = 1 + damping * inflow``. This solves that system instead and normalizes the scores to sum to 1.
    """
    transitions = count_game_transitions(reviews)
    endpoints = transitions.selectExpr(
        "stack(2, target, nvl2(source, weight, 0), 0L, source, 0L, weight) AS (node, came, left)"
    )
    games = materialize(
        endpoints.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("came").alias("arrivals"), F.sum("left").alias("departures"))
    )
    out_degrees = games.selectExpr("node AS source", "departures")
    out_edges = lookup(
        transitions, out_degrees, ["source"], spread_by="target", stored=True
    )
    edges = materialize(
        out_edges.selectExpr(
            "source", "target", f"{damping}D * weight / departures AS weight"
        )
    )
    scores = solve_fixed_point(
        [AffineMap(edges, games.selectExpr("node", "1D AS value"))], sweeps=6
    )
    score = col("value") / scores.agg(F.sum("value")).scalar()
    return games.join(scores, "node").select(
        col("node").alias("app_id"), "arrivals", score.alias("score")
    )


def adjusted_game_scores(reviews: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Compute each game's recommendation rate, adjusted for author bias and small sample sizes.

    A recommendation is modelled as the global mean plus a game effect and an author effect, fitted by
    least squares with a ridge ``penalty``. At the optimum, each effect is the sum of its reviews' residuals
    after accounting for the other factor, divided by the review count plus the penalty.

    The solver works on effects scaled by the square root of that divisor. Both factors then share one set of
    weights, and games with many reviews are solved with precision that matches their influence.
    """
    counts = [count("*").alias("reviews"), count_if("recommended").alias("recommended")]
    pair_counts, metrics = materialize_with_metrics(
        reviews.groupBy("app_id", "author_steamid").agg(*counts),
        mean=F.sum("recommended") / F.sum("reviews"),
    )
    mean = metrics["mean"] or 0.0

    def aggregate_by(key: str) -> DataFrame:
        return (
            pair_counts.groupBy(col(key).alias("node"))
            .agg(
                F.sum("reviews").alias("reviews"),
                F.sum("recommended").alias("recommended"),
            )
            .withColumn("scale", sqrt(col("reviews") + penalty))
        )

    games, authors = materialize_all(
        aggregate_by("app_id"), aggregate_by("author_steamid")
    )
    scale_lookups = [
        (games.selectExpr("node AS app_id", "scale AS game_scale"), ["app_id"]),
        (
            authors.selectExpr("node AS author_steamid", "scale AS author_scale"),
            ["author_steamid"],
        ),
    ]
    scaled = join_lookup_tables(
        pair_counts, scale_lookups, spread_by="app_id ^ author_steamid", stored=True
    )
    edges = materialize(
        scaled.selectExpr(
            "app_id", "author_steamid", "-reviews / game_scale / author_scale AS weight"
        )
    )

    def build_update(target_col: str, totals: DataFrame, source_col: str) -> AffineMap:
        constants = totals.selectExpr(
            "node", f"(recommended - reviews * {mean}D) / scale AS value"
        )
        return AffineMap(
            edges.selectExpr(
                f"{source_col} AS source", f"{target_col} AS target", "weight"
            ),
            constants,
        )

    updates = [
        build_update("author_steamid", authors, "app_id"),
        build_update("app_id", games, "author_steamid"),
    ]
    return games.join(solve_fixed_point(updates, sweeps=2), "node").selectExpr(
        "node AS app_id",
        "reviews",
        "recommended / reviews AS raw_share",
        f"{mean}D + value / scale AS adjusted_share",
    )


def audience_communities(reviews: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Cluster games by shared authors, identifying each ``community`` by its game with the most authors.

    Clustering runs on the bipartite graph with one edge per author and reviewed game. This connects all of
    an author's games without creating more edges than there are reviews.
    """
    # Encode games as even node IDs and authors as odd node IDs.
    node_id_sql = {"source": "2BD * app_id", "target": "2BD * author_steamid + 1"}
    endpoints = [
        f"CAST({sql} AS DECIMAL(20, 0)) AS {name}" for name, sql in node_id_sql.items()
    ]
    pairs = materialize(reviews.select("app_id", "author_steamid").distinct())
    labels = detect_communities(pairs.selectExpr(*endpoints, "1 AS weight"), min_gain)
    game_labels = labels.filter("node % 2 = 0").selectExpr(
        "node DIV 2 AS app_id", "label"
    )
    games = materialize(
        pairs.groupBy("app_id")
        .agg(count("*").alias("authors"))
        .join(game_labels, "app_id")
    )
    communities = games.groupBy("label").agg(
        min_by("app_id", struct(-col("authors"), "app_id")).alias("community"),
        count("*").alias("community_games"),
    )
    game_communities = lookup(
        games, communities, ["label"], spread_by="app_id", stored=True
    )
    return game_communities.select("app_id", "authors", "community", "community_games")
