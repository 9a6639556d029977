"""Data quality queries that run against a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewmart.operators.profiling import profile_columns
from reviewmart.operators.unions import union_all
from reviewmart.plans.inputs import CSV_ARCHIVES, InputTables
from reviewmart.plans.quality import audits
from reviewmart.schemas import ROW_NO
from reviewmart.session import run_concurrently
from reviewmart.sources.csv_records import get_rejected_records
from reviewmart.sources.scratch import scratch_path
from reviewmart.sources.store import TableStore


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header against the expected columns, as a pre-load check."""
    inputs = InputTables(spark, data_dir)
    checks = _union_with_source(
        {archive: inputs.csv_export(archive).header_check() for archive in CSV_ARCHIVES}
    )
    return checks.selectExpr(
        "source",
        "file AS file_no",
        "column_names",
        "missing",
        "unexpected",
        "repeated",
        "usable",
        "data_records",
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every CSV record that cannot be loaded, with its location and rejection reason."""
    inputs = InputTables(spark, data_dir)

    def find_rejected(archive: str) -> DataFrame:
        return get_rejected_records(
            inputs.csv_export(archive).judged_records()
        ).withColumnRenamed("file", "file_no")

    rejected = run_concurrently(
        spark, {archive: partial(find_rejected, archive) for archive in CSV_ARCHIVES}
    )
    quarantine = TableStore(spark, scratch_path(spark, "quarantine"))
    quarantined_df = quarantine.replace("refused_record", _union_with_source(rejected))
    quarantine.commit()
    return quarantined_df


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all input rows by status: incomplete, duplicate or clean, and matched or unmatched."""
    inputs = InputTables(spark, data_dir)
    return audits.reconcile(inputs.raw_reviews, inputs.raw_catalog)


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column: missing values, distinct values and rows dropped solely because of it."""
    inputs = InputTables(spark, data_dir)
    exports = {"game_reviews": inputs.raw_reviews, "game_catalog": inputs.raw_catalog}
    return _union_with_source(
        {
            source: profile_columns(df, skipping=[ROW_NO])
            for source, df in exports.items()
        }
    )


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog rows discarded by the first-match rule and the reviews affected."""
    inputs = InputTables(spark, data_dir)
    return audits.find_catalog_conflicts(inputs.raw_catalog, inputs.raw_reviews)


def unmatched_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed games with no catalog match, and thus no name or playtime facts, and report the reason."""
    inputs = InputTables(spark, data_dir)
    return audits.unmatched_games(inputs.raw_reviews, inputs.raw_catalog)


def implausible_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean reviews whose values distort the playtime percentages or the edited flag."""
    return audits.find_implausible_reviews(InputTables(spark, data_dir).raw_reviews)


def review_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's incomplete, duplicate, new and late rows per arrival date."""
    return audits.compute_feed_health(InputTables(spark, data_dir).review_feed)


def _union_with_source(results: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(source).alias("source"), "*") for source, df in results.items()
    )
