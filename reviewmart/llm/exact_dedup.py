"""Exact deduplication as a stateful stream, using only DataFrame functions.

Parquet files of documents land in a folder. For each SHA-256 text digest seen, the RocksDB state store holds
the smallest id, that document's locator (file and row), and a count. There is no watermark, so state never
expires and duplicates are detected however far apart they arrive. The state holds no text: when digests match,
the canonical text is fetched by its locator, and the two are compared byte for byte.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null counts as empty.
Exactly one canonical row is kept per group: the smallest id, nulls last, with ties broken by file and row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_replace,
    sha2,
    unhex,
)

from reviewmart.llm.filtering import filter_by_decisions, row_key
from reviewmart.llm.tasks import (
    materialize_and_clean_shuffle,
    materialize_and_clean_scratch,
)
from reviewmart.operators.joins import lookup
from reviewmart.session import temporary_settings
from reviewmart.sources.folders import Folder
from reviewmart.sources.scratch import materialize, scratch_path

FILES_PER_BATCH = 10_000

# By default, a file stream ignores files that are a week older than the newest it has seen.
_MAX_FILE_AGE = f"{2**63 - 1}ms"
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.unloadOnCommit": "true",
}
_STATE_SCHEMA = "digest binary, keeper struct<no_id boolean, id long, file string, row long>, group_size long"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no change."""
    return regexp_replace(
        coalesce(text, lit("")),
        r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+",
        " ",
    )


def digest_of(text: Column) -> Column:
    """Return the SHA-256 digest of a normalised text, used as its state key."""
    return unhex(sha2(text, 256))


class Deduplicator:
    """Deduplicates a Parquet file, or an append-only folder of Parquet files, with ``doc_id`` and ``text`` columns.

    :param source: the input path. Files must not be moved or modified, since the state references their rows.
    :param checkpoint: a shared folder for the state; reuse it to resume.
    """

    def __init__(self, spark: SparkSession, source: str, checkpoint: str):
        self._spark = spark
        self._source = source
        self._checkpoint = checkpoint

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> "Deduplicator":
        """Update the state with all unprocessed files. Duplicates are partially aggregated before the shuffle."""
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        docs = self._located(reader)
        groups = _group_duplicates(
            docs.withColumn("digest", digest_of(normalise_whitespace(col("text")))),
            "digest",
        )
        writer = (
            groups.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", self._checkpoint)
        )
        with temporary_settings(self._spark, _STATE_SETTINGS):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return self

    def state(self) -> DataFrame:
        """Return one row per digest seen, with ``keeper`` (the canonical row's id and locator) and ``group_size``."""
        if not Folder(self._spark, f"{self._checkpoint}/commits").last_name("[0-9]*"):
            return self._spark.createDataFrame([], _STATE_SCHEMA)
        with temporary_settings(self._spark, _STATE_SETTINGS):
            entries = self._spark.read.format("statestore").load(self._checkpoint)
            return materialize(
                entries.select("key.*", "value.*").toDF(
                    "digest", "keeper", "group_size"
                )
            )

    def decisions(self) -> DataFrame:
        """Process any new files and return a keep-or-drop decision for every row.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the row's own locator,
        ``file`` and ``row``. On a hash collision, the different texts form separate groups.
        """
        docs = self._located(self._spark.read)
        duplicates = materialize(self.catch_up().state().filter("group_size > 1"))
        digests = docs.select(
            "doc_id",
            "file",
            "row",
            digest_of(normalise_whitespace(col("text"))).alias("digest"),
        )
        joined = materialize_and_clean_shuffle(
            lookup(
                digests, duplicates, ["digest"], "left", spread_by="xxhash64(file, row)"
            )
        )
        candidates = joined.filter("group_size > 1").join(
            docs.drop("doc_id"), ["file", "row"]
        )
        candidates = materialize_and_clean_shuffle(
            candidates.withColumn("text", normalise_whitespace(col("text")))
        )
        collisions = _find_hash_collisions(candidates)
        if not collisions.isEmpty():
            colliding = candidates.join(collisions, "digest", "left_semi").drop(
                "keeper", "group_size"
            )
            regrouped = lookup(
                colliding,
                materialize(_group_duplicates(colliding, "text")),
                ["text"],
                spread_by="row",
            )
            joined = joined.join(collisions, "digest", "left_anti").unionByName(
                regrouped.drop("text")
            )
        return joined.selectExpr(
            "doc_id",
            "IF(keeper IS NULL, doc_id, keeper.id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "keeper IS NULL OR keeper.file = file AND keeper.row = row AS kept",
            "lower(hex(digest)) AS text_sha256",
            "file",
            "row",
        )

    def _located(self, reader) -> DataFrame:
        docs = (
            reader.schema("doc_id long, text string")
            .option("recursiveFileLookup", True)
            .parquet(self._glob())
        )
        return docs.select("doc_id", "text", *_locator_columns())

    def _glob(self) -> str:
        """Return a glob that matches only the source path; a file stream needs a glob to read a single file."""
        parent, slash, name = self._source.rstrip("/").rpartition("/")
        return f"{parent}{slash}{{{name}}}"


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame by text, preserving all columns. The stream reads a temporary copy of the texts."""
    spark = docs.sparkSession

    def compute_decisions() -> DataFrame:
        folder = scratch_path(spark, "arrivals")
        docs.select(col("doc_id").cast("long"), "text", row_key()).write.parquet(folder)
        duplicates = (
            Deduplicator(spark, folder, scratch_path(spark, "state"))
            .decisions()
            .filter("group_size > 1")
        )
        keys = spark.read.parquet(folder).select("row_key", *_locator_columns())
        return keys.join(duplicates, ["file", "row"]).select("row_key", "kept")

    return filter_by_decisions(
        docs, materialize_and_clean_scratch(spark, compute_decisions)
    )


def _locator_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]


def _group_duplicates(docs: DataFrame, key: str) -> DataFrame:
    canonical = expr("min(struct(doc_id IS NULL AS no_id, doc_id AS id, file, row))")
    return docs.groupBy(key).agg(
        canonical.alias("keeper"), count("*").alias("group_size")
    )


def _find_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Return the digest of each candidate whose text differs from its canonical row's text."""
    canonical = candidates.filter("keeper.file = file AND keeper.row = row").selectExpr(
        "digest", "text AS kept_text"
    )
    joined = lookup(
        candidates,
        canonical,
        ["digest"],
        "left",
        spread_by="xxhash64(file, row)",
        stored=True,
    )
    return materialize_and_clean_shuffle(
        joined.filter("text IS DISTINCT FROM kept_text").select("digest")
    )
