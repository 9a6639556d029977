"""Queries that apply each operator to a full table, given a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from reviewmart.llm import pieces
from reviewmart.llm.exact_dedup import Deduplicator
from reviewmart.llm.jaccard import NearDuplicates
from reviewmart.llm.language import LanguageModel
from reviewmart.llm.mixing import (
    TrainingMix,
    assign_schedules_round_robin,
    mix_documents,
    word_count,
)
from reviewmart.llm.neighbours import is_finite_vector, top_k
from reviewmart.llm.substring_dedup import remove_duplicate_substrings
from reviewmart.llm.token_counts import count_tokens, load_wordpiece_vocabulary
from reviewmart.llm.toxic_terms import learn_terms
from reviewmart.llm.toxicity import score_toxicity
from reviewmart.llm.training import is_held_out
from reviewmart.llm.warc import WebArchive
from reviewmart.operators.joins import lookup
from reviewmart.sources.scratch import materialize, scratch_path

# Weights at the start, middle and end of training: decreasing, increasing and peaked, with means of 3, 1 and 2.
CURRICULUM = [[4, 3, 2], [0.5, 1, 1.5], [1.5, 2.5, 1.5]]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in the held-out set."""
    return df.filter(~is_held_out(col("doc_id")))


def build_standard_mix(docs: DataFrame, **options) -> TrainingMix:
    """Build a training mix from :data:`CURRICULUM`, with a budget of 1.5x the corpus and at most two epochs per source."""
    return mix_documents(
        docs,
        assign_schedules_round_robin(docs, CURRICULUM),
        budget=1.5,
        max_epochs=2,
        **options,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, with embeddings quantised to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantised = vectors.selectExpr(
        "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS embedding"
    )
    return top_k(quantised.filter("vec_id % 20 = 0"), quantised, 20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return NearDuplicates(docs, words=4, threshold=0.85).classes()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using terms learned from the training split's labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    terms = learn_terms(
        docs, filter_training_rows(read_table(spark, data_dir, "labels"))
    )
    return score_toxicity(docs, terms).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("attacks").alias("n_attacks"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    source_path = f"{str(data_dir).rstrip('/')}/documents.parquet"
    return (
        Deduplicator(spark, source_path, scratch_path(spark, "state"))
        .decisions()
        .drop("file", "row")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC, then look up each in the index and read its record back."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, scratch_path(spark, "archive")).write(pages)
    records = archive.read(archive.find(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first training position in the standard mix."""
    docs = read_table(spark, data_dir, "documents").select(
        monotonically_increasing_id().alias("row_id"),
        "doc_id",
        "source",
        word_count(col("text")).alias("size"),
        xxhash64("doc_id", "text").alias("identity"),
    )
    docs = materialize(docs)
    sequence, sources = build_standard_mix(
        docs, size=col("size"), identity=col("identity")
    )
    doc_usage = materialize(sequence).groupBy("row_id")
    doc_usage = doc_usage.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    docs, sources = (
        df.withColumn("source", struct("source")) for df in (docs, sources)
    )
    joined = lookup(docs, sources, ["source"], spread_by="row_id", stored=True).join(
        doc_usage, "row_id", "left"
    )
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    ).fillna({"taken": 0})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    predictions = LanguageModel.fit(filter_training_rows(docs)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return pieces.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, load_wordpiece_vocabulary()).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 50-byte substrings that occur in an earlier document."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 50
    )
    summary_exprs = ["bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"]
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)
