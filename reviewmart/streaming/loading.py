"""Streaming ingestion of CSV files into a staging table, and of the review feed into the warehouse."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from reviewmart.operators.cleaning import has_value_sql
from reviewmart.plans.load.build import append_reviews
from reviewmart.plans.load.ingest import open_csv_export
from reviewmart.schemas import REVIEW_FIELDS
from reviewmart.session import run_concurrently
from reviewmart.sources.csv_records import CsvExport, get_rejected_records
from reviewmart.sources.scratch import materialize
from reviewmart.sources.store import TableStore
from reviewmart.streaming.feeds import foreach_batch_writer, exactly_once_writer

STAGED_REVIEWS = "reviews"
REJECTED_REVIEWS = "reviews_refused"
LEDGER = "ledger"

FILES_PER_BATCH = 1000
RECORD_STATUSES = ("refused", "incomplete", "loaded")

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def load_feed(feed: DataFrame, location: str) -> DataStreamWriter:
    """Append each micro-batch of the feed to the warehouse at ``location``, whose catalog must already be loaded.

    The stream is stateless because the warehouse deduplicates against its stored reviews. That covers
    duplicates in later batches, retried batches, and reviews from the initial export.
    """
    return foreach_batch_writer(
        feed, location, lambda batch_df, _: append_reviews(batch_df, location)
    )


def ingest_csv_files(
    spark: SparkSession,
    folder: str,
    location: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Stage the complete rows of each review CSV file arriving in ``folder``, and record the file in the ledger.

    The stream contains only the paths of new files. Their contents are parsed by the same splittable
    reader as in a batch load, and rejected records are written to a separate table.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    file_stream = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(folder)

    def update_store(store: TableStore, batch_df: DataFrame) -> None:
        # Readers treat paths as glob patterns, so escape glob metacharacters.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        if paths:
            _stage(store, open_csv_export(spark, paths, REVIEW_FIELDS))

    return exactly_once_writer(file_stream.select("path"), location, update_store)


def read_ledger(store: TableStore) -> DataFrame:
    """Return one row per ingested file, with its header validity and record counts by status."""
    metric_fields = dict.fromkeys(
        ["data_records", *RECORD_STATUSES, "last_created"], "bigint"
    )
    store.declare(LEDGER, {"file": "string", "usable": "boolean", **metric_fields})
    return store.read(LEDGER)


def _stage(store: TableStore, export: CsvExport) -> None:
    is_complete = " AND ".join(
        has_value_sql(name, dtype) for name, dtype in export.fields.items()
    )
    status_col = expr(
        f"CASE WHEN reason IS NOT NULL THEN 'refused' WHEN {is_complete} THEN 'loaded' ELSE 'incomplete' END"
    )
    records = materialize(export.judged_records().withColumn("fate", status_col))
    file_stats = records.groupBy("file").agg(
        *(
            expr(f"count_if(fate = '{status}') AS {status}")
            for status in RECORD_STATUSES
        ),
        expr("max(timestamp_created) FILTER (WHERE fate = 'loaded') AS last_created"),
    )
    files = export.files.select("file", "usable", "data_records")
    outputs = {
        STAGED_REVIEWS: records.filter("fate = 'loaded'").select(
            "file", "byte_offset", *export.fields
        ),
        REJECTED_REVIEWS: get_rejected_records(records),
        LEDGER: files.join(file_stats, "file", "left").fillna(0, list(RECORD_STATUSES)),
    }
    run_concurrently(
        store.spark,
        {table: partial(store.append, table, df) for table, df in outputs.items()},
    )
