"""Apply per-row keep/drop decisions to documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, concat_ws, expr, sha2, unhex

from reviewmart.llm.tasks import positional_column_names
from reviewmart.sources.scratch import materialize


def row_key() -> Column:
    """Return a SHA-256 digest of ``doc_id`` and ``text``. Rows with the same key may differ in other columns."""
    return unhex(
        sha2(concat_ws(":", expr("coalesce(string(doc_id), '')"), "text"), 256)
    ).alias("row_key")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by the per-row ``row_key`` and ``kept`` flag in ``decisions``, leaving kept rows unchanged.

    Rows that share a key are all kept or all dropped if their decisions agree, and deduplicated to one otherwise.
    """
    decisions_by_key = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("any_kept"), bool_and("kept").alias("all_kept")
    )
    keys_with_drops = materialize(decisions_by_key.filter("NOT all_kept"))
    column_names = positional_column_names(docs, "doc_id", "text")
    keyed_docs = docs.toDF(*column_names).select("*", row_key())
    filtered_docs = keyed_docs.join(keys_with_drops, "row_key", "left_anti")
    if not (keys_to_deduplicate := keys_with_drops.filter("any_kept")).isEmpty():
        filtered_docs = filtered_docs.union(
            keyed_docs.join(keys_to_deduplicate, "row_key", "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return filtered_docs.select(*column_names).toDF(*docs.columns)
