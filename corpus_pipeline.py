"""Pipeline that converts raw documents to token ids in training order.

Each stage takes a session, the previous stage's output, and the data folder. All but the last preserve their
input columns, regardless of column names. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from reviewmart.llm import pieces
from reviewmart.llm.exact_dedup import drop_exact_duplicates
from reviewmart.llm.jaccard import NearDuplicates
from reviewmart.llm.language import LanguageModel
from reviewmart.llm.mixing import restore_write_order
from reviewmart.llm.queries import read_table, build_standard_mix, filter_training_rows
from reviewmart.llm.tasks import positional_column_names, materialize_and_clean_shuffle
from reviewmart.session import start_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null or have no letters, and texts whose top language has a probability below 0.5.

    The model is trained on the ``lang`` labels. If no document is labelled, only the first filter applies.
    """
    return LanguageModel.fit(filter_training_rows(docs)).keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping exactly one row with the smallest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster at Jaccard threshold 0.8 on five-word shingles. All texts without words are kept."""
    return NearDuplicates(docs, words=5, threshold=0.8).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the standard source mix in training order.

    Each document appears at most twice, and documents without words are dropped. Null is treated as its own source.
    """
    column_names = positional_column_names(docs, "doc_id", "text", "source")
    return (
        build_standard_mix(docs.toDF(*column_names))
        .sequence.select(*column_names)
        .toDF(*docs.columns)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, ``n_tokens`` and a round-trip flag. Null text yields null ids."""
    return pieces.encode(restore_write_order(docs)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(start_session("corpus-pipeline"), data_folder).write.parquet(output_folder)
