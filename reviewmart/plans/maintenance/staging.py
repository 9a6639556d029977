"""Two append-only tables: raw review batches and the author dimension."""

from pyspark.sql import DataFrame

from reviewmart.operators.joins import materialize_if_large
from reviewmart.operators.keys import DimensionMembers, assign_surrogate_keys
from reviewmart.operators.ordered import quantile_blocks
from reviewmart.plans.load import dimensions
from reviewmart.plans.load.cleaning import complete_reviews
from reviewmart.schemas import ROW_NO
from reviewmart.sources.store import Layout, TableStore

STAGED_REVIEWS = "reviews"


def stage_delivery(delivery: DataFrame, location: str) -> TableStore:
    """Append raw reviews unchanged. Columns are matched by name, and new columns are null in existing rows."""
    store = TableStore(delivery.sparkSession, location)
    store.append(STAGED_REVIEWS, delivery)
    store.commit()
    return store


def register_authors(raw_reviews: DataFrame, location: str) -> TableStore:
    """Append new authors of complete reviews to ``dim_author``, assigning the next available surrogate keys."""
    store = TableStore(raw_reviews.sparkSession, location)
    review_authors = complete_reviews(raw_reviews).selectExpr(
        ROW_NO, "author_steamid AS steam_id"
    )
    existing_authors = store.read_if_written("dim_author")
    blocks = quantile_blocks(raw_reviews, ROW_NO)
    authors = DimensionMembers(
        materialize_if_large(dimensions.authors(review_authors).rows), ["steam_id"]
    )
    store.append(
        "dim_author",
        assign_surrogate_keys(authors, existing_authors, blocks=blocks),
        Layout(sort_by=authors.key),
    )
    store.commit()
    return store
