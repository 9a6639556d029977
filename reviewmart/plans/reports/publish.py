"""Publish results from the persisted warehouse to directories read by BI tools.

Each output has a stable path where any Parquet reader sees only the latest run.
"""

from functools import partial

from pyspark.sql import DataFrame

from reviewmart.plans.load.dimensions import ACQUISITION_FLAGS, LIST_COLUMNS
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.plans.reports import reports
from reviewmart.plans.reports.totals import Totals, WarehouseTotals
from reviewmart.session import run_concurrently
from reviewmart.sources.publishing import publishing
from reviewmart.sources.store import Layout

REPORTS = "reports"
EXTRACT = "review_extract"


def build_report_suite(
    totals: Totals, game: str, year: int, wide_counts: bool = False
) -> dict[str, DataFrame]:
    """Build all reports, keyed by published name. The last two are filtered to ``game`` and ``year``."""
    return {
        "q01_playtime_by_genre": reports.playtime_by_genre(totals),
        "q02_playtime_by_category": reports.playtime_by_category(totals),
        "q03_playtime_by_developer": reports.playtime_by_developer(totals),
        "q04_sentiment_by_language": reports.sentiment_by_language(totals),
        "q05_vote_summary": reports.vote_summary(totals),
        "q06_reviews_by_acquisition": reports.reviews_by_acquisition(
            totals, wide=wide_counts
        ),
        "q07_top_post_review_play": reports.top_post_review_play(totals),
        "q08_reviews_per_year": reports.reviews_per_year(totals),
        "q09_top_game_per_year": reports.top_game_per_year(totals),
        "q10_game_monthly_reviews": reports.game_monthly_reviews(totals, game, year),
        "q11_game_recommendation": reports.game_recommendation(totals, game, year),
    }


def publish_reports(
    warehouse: Warehouse,
    destination: str,
    game: str,
    year: int,
    wide_counts: bool = False,
) -> dict[str, DataFrame]:
    """Write each report to ``<destination>/reports/<name>`` and read it back, replacing the entire previous run."""
    spark = warehouse.spark
    suite = build_report_suite(WarehouseTotals(warehouse), game, year, wide_counts)
    with publishing(spark, destination, REPORTS) as output_dir:
        run_concurrently(
            spark,
            {
                name: partial(df.write.parquet, f"{output_dir}/{name}")
                for name, df in suite.items()
            },
        )
    published_dir = f"{destination}/{REPORTS}"
    return {
        name: spark.read.schema(df.schema).parquet(f"{published_dir}/{name}")
        for name, df in suite.items()
    }


def denormalize_reviews(warehouse: Warehouse) -> DataFrame:
    """Denormalize the star schema into one row per review."""
    reviews = warehouse.describe(
        warehouse.read("fact_review"),
        language_id=["name AS language"],
        game_id=["steam_id AS app_id", "name AS game_name"],
        date_id=["date AS created", "year"],
    )
    playtime = warehouse.describe(
        warehouse.read("fact_playtime"),
        method_of_acquisition_id=list(ACQUISITION_FLAGS),
        **{f"{dimension}_id": [f"name AS {dimension}"] for dimension in LIST_COLUMNS},
    )
    return reviews.join(
        playtime, reviews.review_id == playtime.author_playtime_id, "left"
    ).selectExpr(
        "review_id",
        "created",
        "year",
        "app_id",
        "game_name",
        "steam_id AS author_steamid",
        "language",
        "recommended",
        "votes_helpful",
        "votes_funny",
        *LIST_COLUMNS,
        *ACQUISITION_FLAGS,
        "playtime_forever",
    )


def publish_extract(warehouse: Warehouse, destination: str) -> DataFrame:
    """Write :func:`denormalize_reviews` to ``<destination>/review_extract`` and read it back.

    The output is partitioned by year and replaces the previous extract.
    """
    df = denormalize_reviews(warehouse)
    with publishing(warehouse.spark, destination, EXTRACT) as output_dir:
        Layout("year", ["created"]).write(df, output_dir)
    return (
        warehouse.spark.read.schema(df.schema)
        .parquet(f"{destination}/{EXTRACT}")
        .select(df.columns)
    )
