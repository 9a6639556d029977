"""Catalog analytics covering all games, with or without reviews."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, concat, count, lit, transform

from reviewmart.functions.lists import first_item_tags, distinct_items
from reviewmart.operators.components import connected_components
from reviewmart.operators.joins import lookup, shuffle_partitions
from reviewmart.sources.scratch import materialize, materialize_with_metrics


def frequent_tag_sets(
    catalog: DataFrame, min_games: int = 2, min_support_percent: int = 1
) -> DataFrame:
    """Mine frequent itemsets of subgenres and subcategories using parallel FP-growth."""

    def prefix_tags(column: str, prefix: str) -> Column:
        return transform(
            array_remove(first_item_tags(column), ""),
            lambda tag: concat(lit(prefix), tag),
        )

    game_tags = catalog.select(
        concat(
            prefix_tags("genres", "genre:"), prefix_tags("categories", "category:")
        ).alias("items")
    )
    transactions, metrics = materialize_with_metrics(game_tags, games=count("*"))
    min_count = max(min_games, -(-metrics["games"] * min_support_percent // 100))
    # FPGrowth converts minSupport from a fraction back to a count; subtracting 0.5 avoids rounding errors.
    min_support = min(1.0, (min_count - 0.5) / max(metrics["games"], 1))
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=shuffle_partitions(catalog))
        .fit(transactions)
        .freqItemsets
    )
    return itemsets.filter(col("freq") >= min_count).selectExpr(
        "array_join(sort_array(items), ',') AS tags",
        "size(items) AS tag_count",
        "freq AS games",
    )


def developer_networks(catalog: DataFrame) -> DataFrame:
    """Group developers into connected components by shared games, each named after the member that sorts first."""
    teams = catalog.select(distinct_items("developers").alias("team"))
    # A star graph per team gives the same connectivity as generating all pairwise edges.
    star_edges = teams.selectExpr(
        "array_min(team) AS source", "explode(team) AS target"
    )
    edges = materialize(
        star_edges.groupBy("source", "target").agg(count("*").alias("games"))
    )
    components = connected_components(edges.drop("games"))
    # Each game contributes exactly one self-loop, at the center of its star, so it is counted once.
    game_counts = edges.filter("source = target").selectExpr("source AS node", "games")
    networks = (
        components.join(game_counts, "node", "left")
        .groupBy("label")
        .agg(
            F.min("node").alias("network"),
            count("*").alias("network_developers"),
            F.sum("games").alias("network_games"),
        )
    )
    memberships = lookup(
        components, materialize(networks), ["label"], spread_by="node", stored=True
    )
    return memberships.selectExpr(
        "node AS developer", "network", "network_developers", "network_games"
    )
