"""Command-line interface. Each command is a function whose parameters, after the session, become its options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewmart.operators.cleaning import normalize_name
from reviewmart.plans.load.build import (
    append_reviews,
    build_warehouse,
    ensure_warehouse,
)
from reviewmart.plans.load.cleaning import build_catalog_entries
from reviewmart.plans.load.ingest import load_from_csv, count_rejected_records
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.plans.maintenance import current, history, summary
from reviewmart.plans.maintenance.backfill import backfill_late_games
from reviewmart.plans.reports.publish import (
    EXTRACT,
    REPORTS,
    publish_extract,
    publish_reports,
)
from reviewmart.registry import QUERIES
from reviewmart.schemas import (
    CATALOG_FEED_FIELDS,
    CATALOG_FIELDS,
    REVIEW_FEED_FIELDS,
    REVIEW_FIELDS,
    Fields,
)
from reviewmart.session import start_session
from reviewmart.sources.csv_files import restore_files
from reviewmart.sources.store import TableStore
from reviewmart.streaming import loading, opinions, responses, sittings, totals
from reviewmart.streaming.feeds import read_feed, start

MAX_DISPLAY_ROWS = 100

# Streaming jobs that depend only on the review feed, each paired with the function that reads its result.
COUNTING_JOBS = {
    "language": (totals.count_by_language, totals.language_sentiment),
    "day": (totals.count_by_day_written, totals.daily_game_reviews),
    "sitting": (sittings.track_sittings, sittings.author_sittings),
}

MERGED_TABLES = (
    current.CURRENT_REVIEWS,
    current.CURRENT_GAMES,
    summary.MONTHLY_TOTALS,
    totals.LANGUAGE_SENTIMENT,
    totals.DAILY_REVIEWS,
    totals.DAILY_ARRIVALS,
    opinions.VERSIONS,
    responses.RESPONSES,
)


def load_csv(
    spark: SparkSession,
    reviews: str,
    catalog: str,
    warehouse: str,
    review_header: str = "",
    catalog_header: str = "",
    like_first_file: bool = False,
) -> None:
    """Load the warehouse from two folders of CSV files. For unusual columns, give a header or --like-first-file."""
    fields = _parse_header_fields(review_header, REVIEW_FIELDS), _parse_header_fields(
        catalog_header, CATALOG_FIELDS
    )
    loaded_warehouse = load_from_csv(
        spark, reviews, catalog, warehouse, *fields, like_first_file
    )
    _show(loaded_warehouse.row_counts())
    _show(count_rejected_records(loaded_warehouse))


def unpack(spark: SparkSession, archive: str, output: str) -> None:
    """Restore CSV files from a Parquet archive of their records into a new folder."""
    restore_files(
        spark.read.parquet(archive).withColumnRenamed("file_no", "file"), output
    )


def build(spark: SparkSession, reviews: str, catalog: str, warehouse: str) -> None:
    """Load the warehouse from typed Parquet exports."""
    _show(
        build_warehouse(
            spark.read.parquet(reviews), spark.read.parquet(catalog), warehouse
        ).row_counts()
    )


def append(spark: SparkSession, reviews: str, warehouse: str) -> None:
    """Append a Parquet batch of reviews to the warehouse."""
    _show(append_reviews(spark.read.parquet(reviews), warehouse).row_counts())


def backfill(spark: SparkSession, changes: str, warehouse: str) -> None:
    """Backfill names and playtime facts for late-arriving games from catalog changes."""
    print(
        f"{backfill_late_games(spark.read.parquet(changes), warehouse).count()} playtime facts added"
    )


def reports(
    spark: SparkSession,
    warehouse: str,
    output: str,
    game: str,
    year: int,
    wide_counts: bool = False,
) -> None:
    """Publish the eleven reports and print their folders. --wide-counts allows paired counts beyond 64 bits."""
    for name in publish_reports(
        Warehouse(spark, warehouse), output, game, year, wide_counts
    ):
        print(f"{output}/{REPORTS}/{name}")


def extract(spark: SparkSession, warehouse: str, output: str) -> None:
    """Publish the warehouse as one flat table partitioned by year, and print its path."""
    publish_extract(Warehouse(spark, warehouse), output)
    print(f"{output}/{EXTRACT}")


def name_tables(spark: SparkSession, warehouse: str, database: str) -> None:
    """Register the warehouse tables as views in a Spark catalog database. Rerun after each load."""
    Warehouse(spark, warehouse).name_in_catalog(database)


def preview(spark: SparkSession, warehouse: str, seed: int = 42) -> None:
    """Show ten random rows of each warehouse table."""
    _show(Warehouse(spark, warehouse).preview(seed=seed))


def audit(spark: SparkSession, warehouse: str) -> None:
    """Count rows, duplicate ids and missing ids in each warehouse table."""
    _show(Warehouse(spark, warehouse).key_audit())


def sql(spark: SparkSession, store: str, statement: str) -> None:
    """Run Spark SQL on the tables of a warehouse or any other store."""
    table_store = Warehouse(spark, store)
    table_store.register_views(table_store.tables())
    for merged_table in MERGED_TABLES:
        if merged_table.is_in(table_store):
            merged_table.read(table_store).createOrReplaceTempView(merged_table.name)
    _show(spark.sql(statement))


def current_reviews(spark: SparkSession, reviews: str, store: str) -> None:
    """Create the current reviews table from an export, or upsert a batch into it."""
    table_exists = current.CURRENT_REVIEWS.is_in(TableStore(spark, store))
    job = current.upsert_reviews if table_exists else current.store_current_reviews
    job(spark.read.parquet(reviews), store)


def current_games(spark: SparkSession, catalog: str, store: str) -> None:
    """Create the current games table from an export, or upsert catalog changes into it."""
    table_exists = current.CURRENT_GAMES.is_in(TableStore(spark, store))
    job = current.upsert_games if table_exists else current.store_current_games
    job(spark.read.parquet(catalog), store)


def game_history(spark: SparkSession, catalog: str, changes: str, store: str) -> None:
    """Store the version history of each game, built from the catalog export and all changes to date."""
    entries = build_catalog_entries(spark.read.parquet(catalog))
    _print_folders(
        history.store_game_history(entries, spark.read.parquet(changes), store)
    )


def monthly_summary(spark: SparkSession, reviews: str, store: str) -> None:
    """Build the monthly summary per game from an export, or refresh it incrementally with a batch."""
    job = (
        summary.refresh_summary
        if summary.MONTHLY_TOTALS.is_in(TableStore(spark, store))
        else summary.build_summary
    )
    _show(summary.read_summary(job(spark.read.parquet(reviews), store)))


def stream_csv(spark: SparkSession, landing: str, store: str, every: str = "") -> None:
    """Stage review CSV files as they land. Like all streams it stops once caught up, unless --every is given."""
    start(
        spark, loading.ingest_csv_files(spark, landing, store), every
    ).awaitTermination()


def stream_warehouse(
    spark: SparkSession, feed: str, warehouse: str, catalog: str = "", every: str = ""
) -> None:
    """Stream the review feed into the warehouse. --catalog is required for a new warehouse."""
    if catalog:
        ensure_warehouse(spark.read.parquet(catalog), warehouse)
    start(
        spark,
        loading.load_feed(read_feed(spark, feed, REVIEW_FEED_FIELDS), warehouse),
        every,
    ).awaitTermination()


def stream_counts(
    spark: SparkSession, by: str, feed: str, store: str, every: str = ""
) -> None:
    """Maintain running counts of incoming reviews, and show them once caught up."""
    job, read_result = COUNTING_JOBS[by]
    start(
        spark, job(read_feed(spark, feed, REVIEW_FEED_FIELDS), store), every
    ).awaitTermination()
    _show(read_result(TableStore(spark, store)))


def stream_trending(
    spark: SparkSession, feed: str, catalog: str, store: str, every: str = ""
) -> None:
    """Maintain counts per game and arrival date, and show the top games of the latest weeks once caught up."""
    job = totals.count_by_day_received(
        read_feed(spark, feed, REVIEW_FEED_FIELDS), store
    )
    start(spark, job, every).awaitTermination()
    top_games = totals.trending_games(
        TableStore(spark, store), build_catalog_entries(spark.read.parquet(catalog))
    )
    _show(top_games.orderBy(top_games.window_start.desc(), "place"))


def stream_opinions(
    spark: SparkSession, feed: str, store: str, reviews: str = "", every: str = ""
) -> None:
    """Record edits that flip a review's recommendation, seeding initial versions from the --reviews export."""
    if reviews:
        opinions.seed_versions(spark.read.parquet(reviews), store)
    job = opinions.detect_opinion_changes(
        read_feed(spark, feed, REVIEW_FEED_FIELDS), store
    )
    start(spark, job, every).awaitTermination()


def stream_responses(
    spark: SparkSession, changes: str, feed: str, store: str, every: str = ""
) -> None:
    """Count the reviews written in the week after each catalog change."""
    streams = read_feed(spark, changes, CATALOG_FEED_FIELDS), read_feed(
        spark, feed, REVIEW_FEED_FIELDS
    )
    start(spark, responses.track_responses(*streams, store), every).awaitTermination()


def compact(spark: SparkSession, store: str) -> None:
    """Compact a store's small writes, and print the superseded folders."""
    table_store = TableStore(spark, store)
    table_store.compact()
    table_store.commit()
    for folder in table_store.superseded_folders():
        print(folder)


def query(spark: SparkSession, name: str, data: str, output: str = "") -> None:
    """Run a named query on a data folder; show its first rows, or write them all to the new folder --output."""
    result = QUERIES[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


COMMANDS = (
    load_csv,
    unpack,
    build,
    append,
    backfill,
    reports,
    extract,
    preview,
    audit,
    sql,
    current_reviews,
    current_games,
    game_history,
    monthly_summary,
    stream_csv,
    stream_warehouse,
    stream_counts,
    stream_trending,
    stream_opinions,
    stream_responses,
    compact,
    query,
)

_ARGUMENT_CHOICES = {"name": sorted(QUERIES), "by": sorted(COUNTING_JOBS)}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reviewmart").setLevel(logging.INFO)
    options.pop("command")(start_session(), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewmart", description="A warehouse for game reviews on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.description = command.__doc__
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.annotation is bool:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", action="store_true"
                )
                continue
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=parameter.annotation,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                choices=_ARGUMENT_CHOICES.get(name),
                metavar=name.upper(),
                help=", ".join(_ARGUMENT_CHOICES.get(name, ())),
            )
    return parser


def _parse_header_fields(header: str, schema: Fields) -> Fields:
    """Parse a comma-separated header into fields. Types come from ``schema``; unknown columns default to string."""
    return (
        {
            name: schema.get(name, "string")
            for name in map(normalize_name, header.split(","))
        }
        if header
        else schema
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_folders(store: TableStore) -> None:
    for table in store.tables():
        for folder in store.folders(table):
            print(folder)
