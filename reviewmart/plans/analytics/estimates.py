"""Approximate analytics using sketches: bounded-size summaries built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from reviewmart.functions.lists import first_item_tags
from reviewmart.functions.times import utc_year
from reviewmart.operators.joins import (
    lookup,
    join_lookup_tables,
    shuffle_partitions,
    materialize_if_large,
)
from reviewmart.operators.ordered import number_rows
from reviewmart.schemas import ROW_NO
from reviewmart.sources.scratch import materialize
from reviewmart.sources.store import TableStore

AUTHOR_SKETCHES = "author_sketch"

PLAYTIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketches of 2^14 entries count distinct values with a standard error of 0.8%.
_SKETCH_BITS = 14
# The quantile rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000
# With this many counters, the error in a game's count is below 0.1% of all reviews.
_MAX_TRACKED_GAMES = 4000


def store_author_sketches(reviews: DataFrame, location: str) -> TableStore:
    """Store one HyperLogLog sketch of author IDs per game and year."""
    by_game_year = reviews.groupBy(
        "app_id", utc_year("timestamp_created").alias("year")
    )
    store = TableStore(reviews.sparkSession, location)
    store.replace(
        AUTHOR_SKETCHES,
        by_game_year.agg(
            hll_sketch_agg("author_steamid", _SKETCH_BITS).alias("sketch")
        ),
    )
    store.commit()
    return store


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors from sketches over a cube of game and year; null keys mark totals."""
    return sketches.cube("app_id", "year").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("authors")
    )


def playtime_quantiles(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return approximate p50, p90 and p99 playtime and the exact review count per subgenre."""
    subgenre_reviews = _explode_by_subgenre(
        reviews.select(ROW_NO, "app_id", "author_playtime_forever"), catalog
    )
    quantiles = percentile_approx(
        "author_playtime_forever", list(PLAYTIME_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    summary = subgenre_reviews.groupBy("subgenre").agg(
        count("*").alias("reviews"), quantiles.alias("quantiles")
    )
    return summary.selectExpr(
        "subgenre",
        "reviews",
        *(
            f"quantiles[{index}] AS {name}"
            for index, name in enumerate(PLAYTIME_QUANTILES)
        ),
    )


def heavy_hitter_games(reviews: DataFrame) -> DataFrame:
    """Find games with at least 1% of a year's reviews, using a 0.9% threshold to avoid false negatives."""
    yearly_top_k = reviews.groupBy(utc_year("timestamp_created").alias("year")).agg(
        count("*").alias("year_reviews"),
        expr(f"approx_top_k(app_id, 125, {_MAX_TRACKED_GAMES}) AS leaders"),
    )
    candidates = yearly_top_k.selectExpr(
        "year", "inline(leaders) AS (app_id, reviews)", "year_reviews"
    )
    return candidates.filter("reviews * 1000 >= year_reviews * 9")


def genre_audience_overlap(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the author union and intersection sizes for each pair of subgenres.

    One theta sketch per subgenre avoids a self-join on authors. Each subgenre is paired with all lower-numbered ones.
    """
    subgenre_reviews = _explode_by_subgenre(
        reviews.select(ROW_NO, "app_id", "author_steamid"), catalog
    )
    sketches = materialize(
        subgenre_reviews.groupBy("subgenre").agg(
            theta_sketch_agg("author_steamid", _SKETCH_BITS).alias("sketch")
        )
    )
    hash_bucket = pmod(F.hash("subgenre"), shuffle_partitions(reviews))
    numbered = materialize(
        number_rows(sketches, "number", order=["subgenre"], blocks=[hash_bucket])
    )
    pair_indices = numbered.filter("number > 0").selectExpr(
        "number", "explode(sequence(0, number - 1)) AS other_number"
    )
    lookups = [
        (numbered, ["number"]),
        (
            numbered.toDF(*(f"other_{name}" for name in numbered.columns)),
            ["other_number"],
        ),
    ]
    pairs = join_lookup_tables(
        pair_indices.repartition(shuffle_partitions(reviews)),
        lookups,
        spread_by="number + other_number",
    )
    overlaps = pairs.select(
        least("subgenre", "other_subgenre").alias("subgenre_a"),
        greatest("subgenre", "other_subgenre").alias("subgenre_b"),
        theta_sketch_estimate(
            theta_union("sketch", "other_sketch", _SKETCH_BITS)
        ).alias("either_authors"),
        theta_sketch_estimate(theta_intersection("sketch", "other_sketch")).alias(
            "shared_authors"
        ),
    )
    return overlaps.withColumn(
        "shared_authors", least("shared_authors", "either_authors")
    )


def _explode_by_subgenre(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per review and distinct subgenre, dropping reviews with no catalog entry."""
    subgenres = materialize_if_large(
        catalog.select("app_id", first_item_tags("genres").alias("subgenres"))
    )
    return lookup(reviews, subgenres, ["app_id"], spread_by=ROW_NO).withColumn(
        "subgenre", explode("subgenres")
    )
