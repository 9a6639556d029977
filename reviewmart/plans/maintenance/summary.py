"""An incrementally refreshed summary per game and month that accepts arbitrarily late reviews.

The summary stores additive counts and sums, so a refresh does not reread earlier reviews. Fingerprints
of the reviews already counted are stored in a second table; both tables are committed together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from reviewmart.functions.times import epoch_month, month_start
from reviewmart.operators.membership import filter_new_keys
from reviewmart.operators.merging import MergedTable
from reviewmart.plans.load.cleaning import clean_reviews, with_fingerprint
from reviewmart.sources.scratch import materialize
from reviewmart.sources.store import Layout, TableStore

MONTHLY_TOTALS = MergedTable("monthly_total", ["month", "app_id"])
COUNTED_REVIEWS = "counted_review"

# Duplicates share a creation timestamp, so only the fingerprints for a batch's timestamps are read.
_DEDUP_KEY = ("timestamp_created", "fingerprint")


def build_summary(raw_reviews: DataFrame, location: str) -> TableStore:
    """Build the summary from an export, overwriting any existing summary."""
    store = TableStore(raw_reviews.sparkSession, location)
    counted_reviews = store.replace(
        COUNTED_REVIEWS, _prepare_summary_input(raw_reviews), Layout(sort_by=_DEDUP_KEY)
    )
    MONTHLY_TOTALS.replace(
        store, _aggregate_monthly_totals(counted_reviews, delivered=False)
    )
    store.commit()
    return store


def refresh_summary(delivery: DataFrame, location: str) -> TableStore:
    """Add a batch's reviews to the summary, skipping those already counted. Only the new reviews' totals are written."""
    store = TableStore(delivery.sparkSession, location)
    new_reviews = filter_new_keys(
        materialize(_prepare_summary_input(delivery)),
        store.read(COUNTED_REVIEWS),
        _DEDUP_KEY,
    )
    counted_reviews = store.append(COUNTED_REVIEWS, new_reviews)
    MONTHLY_TOTALS.merge(
        store, _aggregate_monthly_totals(counted_reviews, delivered=True)
    )
    store.commit()
    return store


def read_summary(store: TableStore) -> DataFrame:
    """Return review, recommendation and vote counts and mean playtime per game and month.

    ``added_reviews`` counts the reviews received after the initial export.
    """
    return MONTHLY_TOTALS.read(store).selectExpr(
        "app_id",
        "month",
        "reviews",
        "recommended_reviews",
        "added_reviews",
        "votes_helpful",
        "playtime / reviews AS avg_playtime",
    )


def _prepare_summary_input(raw_reviews: DataFrame) -> DataFrame:
    return with_fingerprint(clean_reviews(raw_reviews)).select(
        *_DEDUP_KEY,
        month_start(epoch_month("timestamp_created")).alias("month"),
        "app_id",
        "recommended",
        "votes_helpful",
        "author_playtime_forever",
    )


def _aggregate_monthly_totals(reviews: DataFrame, delivered: bool) -> DataFrame:
    return reviews.groupBy(*MONTHLY_TOTALS.keys).agg(
        count("*").alias("reviews"),
        count_if("recommended").alias("recommended_reviews"),
        count_if(lit(delivered)).alias("added_reviews"),
        F.sum("votes_helpful").alias("votes_helpful"),
        F.sum("author_playtime_forever").alias("playtime"),
    )
