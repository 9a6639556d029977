"""Data quality audits of the typed inputs that account for dropped rows and flag suspicious retained rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from reviewmart.functions.times import SECONDS_PER_DAY, ceil_epoch_second
from reviewmart.operators.cleaning import deduplicate_rows, first_per_key, is_complete
from reviewmart.operators.joins import fits_broadcast, lookup, materialize_if_large
from reviewmart.plans.load import cleaning
from reviewmart.schemas import ROW_NO, quoted
from reviewmart.sources.scratch import materialize

# Values that pass cleaning but distort the playtime percentages or the edited flag.
PLAUSIBILITY_RULES = {
    "no_playtime": "author_playtime_forever = 0",
    "negative_playtime": (
        "least(author_playtime_forever, author_playtime_last_two_weeks, author_playtime_at_review) < 0"
    ),
    "at_review_over_total": "author_playtime_at_review > author_playtime_forever",
    "recent_over_total": "author_playtime_last_two_weeks > author_playtime_forever",
    "edited_before_created": "timestamp_updated < timestamp_created",
}


def reconcile(raw_reviews: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Reconcile both exports by counting incomplete, duplicate and clean rows, and the clean rows that are matched.

    A review is matched if its game is in the catalog. One catalog row per reviewed game counts as matched.
    """
    review_counts = _count_rows_by_status(
        cleaning.conform_reviews(raw_reviews), "app_id", "reviews"
    )
    catalog_counts = _count_rows_by_status(
        cleaning.conform_catalog(raw_catalog), "appid", "catalog"
    )

    def build_totals_sql(source: str, counts_column: str, matched_expr: str) -> str:
        count_exprs = {
            "raw_rows": f"{counts_column}.raw",
            "incomplete_rows": f"{counts_column}.raw - {counts_column}.complete",
            "repeated_rows": f"{counts_column}.complete - {counts_column}.clean",
            "clean_rows": f"{counts_column}.clean",
            "matched_rows": f"IF(reviews.clean > 0 AND catalog.clean > 0, {matched_expr}, 0)",
        }
        sums_sql = ", ".join(
            f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items()
        )
        return f"struct('{source}' AS source, {sums_sql})"

    totals_sql = f"{build_totals_sql('game_reviews', 'reviews', 'reviews.clean')}, {build_totals_sql('game_catalog', 'catalog', '1')}"
    return (
        review_counts.join(catalog_counts, "game", "full")
        .selectExpr(f"array({totals_sql}) AS both")
        .select(inline("both"))
    )


def _count_rows_by_status(
    raw_df: DataFrame, game_column: str, output_column: str
) -> DataFrame:
    """Return a struct of raw, complete and clean row counts per game, computed in one pass over an export."""
    hashed_df = cleaning.hash_text_columns(
        raw_df.withColumn("_complete", is_complete(raw_df)), keeping=[]
    ).drop(ROW_NO)
    occurrences = hashed_df.groupBy(*map(quoted, hashed_df.columns)).agg(
        count("*").alias("_copies")
    )
    counts_sql = "sum(_copies) AS raw, sum(IF(_complete, _copies, 0)) AS complete, count_if(_complete) AS clean"
    return occurrences.groupBy(col(game_column).alias("game")).agg(
        F.expr(f"struct({counts_sql}) AS {output_column}")
    )


def find_catalog_conflicts(raw_catalog: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Return clean catalog rows that conflict with their game's first row, with differing columns and affected review counts."""
    complete_catalog = cleaning.drop_incomplete_catalog_rows(raw_catalog)
    compared_columns = [
        name for name in complete_catalog.columns if name not in (ROW_NO, "appid")
    ]
    hashed_catalog = cleaning.hash_text_columns(
        complete_catalog, keeping=cleaning.GAME_ATTRIBUTES
    )
    catalog = materialize(
        deduplicate_rows(
            hashed_catalog.withColumnsRenamed(
                {f"{name}_digest": name for name in compared_columns}
            )
        )
    )

    conflicting_games = catalog.groupBy("appid").count().filter("count > 1")
    entries = first_per_key(catalog, ["appid"], ROW_NO).join(
        conflicting_games, "appid", "left_semi"
    )
    reviews = _prefilter_and_clean_reviews(
        raw_reviews, conflicting_games.selectExpr("appid AS app_id")
    )
    review_counts = reviews.groupBy(col("app_id").alias("appid")).agg(
        count("*").alias("reviews")
    )
    retained_entries = entries.select("appid", struct("*").alias("entry")).join(
        review_counts, "appid", "left"
    )
    joined_df = lookup(
        catalog,
        materialize_if_large(retained_entries),
        ["appid"],
        spread_by=ROW_NO,
        stored=True,
    )
    differing_columns = array(
        *(
            when(col(quoted(name)) != col("entry")[name], name)
            for name in compared_columns
        )
    )
    return joined_df.filter(f"{ROW_NO} != entry.{ROW_NO}").select(
        ROW_NO,
        "appid",
        col(f"entry.{ROW_NO}").alias("entry_row_no"),
        array_compact(differing_columns).alias("differing"),
        coalesce("reviews", lit(0)).alias("reviews"),
    )


def unmatched_games(raw_reviews: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Return the reviewed games that load as ``Unknown`` because their catalog rows are ``absent`` or ``incomplete``."""
    catalog = cleaning.conform_catalog(raw_catalog)
    catalog_games = catalog.groupBy(col("appid").alias("app_id")).agg(
        bool_or(is_complete(catalog)).alias("usable")
    )
    reviewed_games = cleaning.conform_reviews(raw_reviews).select("app_id").distinct()
    unmatched_games = materialize(
        reviewed_games.join(catalog_games, "app_id", "left")
        .filter("usable IS NOT TRUE")
        .selectExpr("app_id", "IF(usable IS NULL, 'absent', 'incomplete') AS reason")
    )
    review_stats = (
        _prefilter_and_clean_reviews(raw_reviews, unmatched_games)
        .groupBy("app_id")
        .agg(
            count("*").alias("reviews"),
            count_distinct("author_steamid").alias("authors"),
            F.min(ROW_NO).alias("first_row_no"),
        )
    )
    return unmatched_games.join(review_stats, "app_id")


def _prefilter_and_clean_reviews(raw_reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Clean reviews. If ``games`` can be broadcast, filter to those games first to reduce the deduplication shuffle."""
    reviews = cleaning.conform_reviews(raw_reviews)
    games = materialize_if_large(games.select("app_id"))
    if fits_broadcast(games):
        reviews = reviews.join(broadcast(games), "app_id", "left_semi")
    return cleaning.clean_reviews(reviews)


def find_implausible_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return one row per clean review and plausibility rule that it violates."""
    flagged_reviews = cleaning.conform_reviews(raw_reviews).filter(
        " OR ".join(PLAUSIBILITY_RULES.values())
    )
    violated_rules = array(
        *(
            when(F.expr(condition), rule)
            for rule, condition in PLAUSIBILITY_RULES.items()
        )
    )
    return cleaning.clean_reviews(flagged_reviews).select(
        ROW_NO, explode(array_compact(violated_rules)).alias("rule"), "app_id"
    )


def compute_feed_health(feed: DataFrame) -> DataFrame:
    """Return delivered, incomplete, duplicate and new row counts per arrival day, with latency metrics for new rows.

    A review counts as ``fresh`` on the day it first arrives and as ``repeated`` on every redelivery.
    """
    reviews = cleaning.conform_reviews(feed)
    reviews = cleaning.hash_text_columns(
        reviews.withColumn("_complete", is_complete(reviews)), keeping=[]
    )
    content_columns = [
        quoted(name)
        for name in reviews.columns
        if name not in cleaning.DELIVERY_COLUMNS
    ]
    daily_occurrences = reviews.groupBy(
        col("received_at").cast("date").alias("day"), *content_columns
    ).agg(
        count("*").alias("_copies"),
        F.min(ROW_NO).alias(ROW_NO),
        min_by("received_at", ROW_NO).alias("received_at"),
    )
    is_first = col(ROW_NO) == F.min(ROW_NO).over(Window.partitionBy(*content_columns))
    delay_seconds = when(
        col("_complete") & is_first,
        ceil_epoch_second("received_at") - col("timestamp_created"),
    )
    return (
        daily_occurrences.withColumn("_delay", delay_seconds)
        .groupBy("day")
        .agg(
            F.expr("sum(_copies) AS delivered"),
            F.expr("sum(IF(_complete, 0, _copies)) AS incomplete"),
            F.expr("sum(IF(_complete, _copies, 0)) - count(_delay) AS repeated"),
            F.expr("count(_delay) AS fresh"),
            F.expr(f"count_if(_delay > {SECONDS_PER_DAY}) AS over_a_day_late"),
            F.expr("max(_delay) AS longest_delay_seconds"),
        )
    )
