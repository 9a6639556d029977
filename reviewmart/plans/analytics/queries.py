"""Analytics entry points for a data directory. Queries unaffected by duplicates skip the deduplication shuffle."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.plans.analytics import (
    audiences,
    authors,
    catalog,
    estimates,
    games,
    trends,
)
from reviewmart.plans.inputs import InputTables
from reviewmart.plans.load.cleaning import clean_reviews
from reviewmart.sources.scratch import scratch_path


def game_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audience size, recommendation rate, acquisition counts and playtime per game."""
    tables = InputTables(spark, data_dir)
    return games.game_scorecard(tables.reviews, tables.entries)


def developer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews, authors and playtime per developer, crediting all of a game's developers."""
    tables = InputTables(spark, data_dir)
    return games.developer_scorecard(tables.reviews, tables.entries)


def acquisition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation rate and playtime by language and acquisition flags, with all subtotals."""
    tables = InputTables(spark, data_dir)
    return games.acquisition_cube(tables.reviews, tables.entries)


def early_access_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's early access and post-release reviews."""
    return games.early_access_shift(InputTables(spark, data_dir).reviews)


def game_language_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a game's recommendation rate in each language with its rate in all others."""
    return games.language_gaps(InputTables(spark, data_dir).reviews)


def top_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's top three positive and top three negative reviews by helpful votes."""
    return games.top_helpful_reviews(
        clean_reviews(InputTables(spark, data_dir).raw_reviews, keep_text=True)
    )


def playtime_percentiles_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact playtime quartiles and p95 per game."""
    return games.playtime_percentiles(InputTables(spark, data_dir).reviews)


def recommendation_by_playtime_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation rate and post-review playtime by within-game playtime decile."""
    return games.recommendation_by_playtime_decile(InputTables(spark, data_dir).reviews)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, distinct authors and distinct games by day, month, year and overall."""
    return trends.calendar_rollup(InputTables(spark, data_dir).reviews)


def genre_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subgenre's yearly review share, rank and year-over-year growth."""
    tables = InputTables(spark, data_dir)
    return trends.genre_share_by_year(tables.reviews, tables.entries)


def game_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series per game with running totals and rolling and cumulative recommendation rates."""
    return trends.game_monthly_trend(InputTables(spark, data_dir).reviews)


def negative_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a game's negative reviews spiked above its baseline."""
    return trends.negative_review_bursts(InputTables(spark, data_dir).reviews)


def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, recommendations, primary language and latest library size."""
    return authors.author_profile(InputTables(spark, data_dir).reviews)


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning authors in each month after their first review."""
    return authors.cohort_retention(InputTables(spark, data_dir).complete_reviews)


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of subgenres and subcategories from the catalog."""
    return catalog.frequent_tag_sets(InputTables(spark, data_dir).entries)


def developer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group developers into networks connected by co-developed games."""
    return catalog.developer_networks(InputTables(spark, data_dir).entries)


def co_reviewed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each game, return the ten games that share the most authors with it."""
    return audiences.co_reviewed_games(InputTables(spark, data_dir).complete_reviews)


def game_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by author transitions from one reviewed game to the next."""
    return audiences.game_flow_rank(InputTables(spark, data_dir).complete_reviews)


def adjusted_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's recommendation rate, adjusted for author bias and small sample sizes."""
    return audiences.adjusted_game_scores(InputTables(spark, data_dir).reviews)


def game_audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of games that share authors, as an alternative to catalog genres."""
    return audiences.audience_communities(InputTables(spark, data_dir).complete_reviews)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per game and year, with totals, from stored sketches."""
    store = estimates.store_author_sketches(
        InputTables(spark, data_dir).complete_reviews, scratch_path(spark, "sketches")
    )
    return estimates.estimate_distinct_authors(store.read(estimates.AUTHOR_SKETCHES))


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 playtime per subgenre."""
    tables = InputTables(spark, data_dir)
    return estimates.playtime_quantiles(tables.reviews, tables.entries)


def approx_heavy_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with at least 1% of a year's reviews, along with their estimated counts."""
    return estimates.heavy_hitter_games(InputTables(spark, data_dir).reviews)


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of subgenres."""
    tables = InputTables(spark, data_dir)
    return estimates.genre_audience_overlap(tables.complete_reviews, tables.entries)
