"""Report queries for a data directory. Individual reports read the exports; the suite reads a persisted warehouse."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.operators.unions import row_counts
from reviewmart.plans.inputs import InputTables
from reviewmart.plans.load.queries import build_scratch_warehouse
from reviewmart.plans.reports import reports
from reviewmart.plans.reports.publish import publish_extract, publish_reports
from reviewmart.plans.reports.totals import ExportTotals
from reviewmart.sources.scratch import scratch_path

FEATURED_GAME = "Quillmere Crew"
FEATURED_YEAR = 2020


def playtime_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total playtime per subgenre."""
    return reports.playtime_by_genre(_get_export_totals(spark, data_dir))


def playtime_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total playtime per subcategory."""
    return reports.playtime_by_category(_get_export_totals(spark, data_dir))


def playtime_by_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total playtime per first-listed developer."""
    return reports.playtime_by_developer(_get_export_totals(spark, data_dir))


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of positive and negative reviews per language."""
    return reports.sentiment_by_language(_get_export_totals(spark, data_dir))


def vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews voted helpful, funny or both."""
    return reports.vote_summary(_get_export_totals(spark, data_dir))


def reviews_by_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews of purchased and free copies per game, each weighted by the game's review count."""
    return reports.reviews_by_acquisition(_get_export_totals(spark, data_dir))


def top_post_review_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games by post-review playtime percentage."""
    return reports.top_post_review_play(_get_export_totals(spark, data_dir))


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews written in each year."""
    return reports.reviews_per_year(_get_export_totals(spark, data_dir))


def top_game_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reviewed game name for each year, including ties."""
    return reports.top_game_per_year(_get_export_totals(spark, data_dir))


def game_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per month for the featured game and year."""
    return reports.game_monthly_reviews(
        _get_export_totals(spark, data_dir), FEATURED_GAME, FEATURED_YEAR
    )


def game_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommendation percentage and review count for the featured game and year."""
    return reports.game_recommendation(
        _get_export_totals(spark, data_dir), FEATURED_GAME, FEATURED_YEAR
    )


def report_suite_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, publish all eleven reports from it and count the rows read back from each."""
    warehouse = build_scratch_warehouse(InputTables(spark, data_dir))
    results = publish_reports(
        warehouse, scratch_path(spark, "reports"), FEATURED_GAME, FEATURED_YEAR
    )
    return row_counts(results, "report")


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and publish it as one denormalized table partitioned by year."""
    warehouse = build_scratch_warehouse(InputTables(spark, data_dir))
    return publish_extract(warehouse, scratch_path(spark, "extract"))


def _get_export_totals(spark: SparkSession, data_dir: str) -> ExportTotals:
    return ExportTotals(InputTables(spark, data_dir))
