"""Full and incremental loads of reviews into the warehouse.

Besides the star schema, the warehouse stores two tables needed by incremental loads: the catalog entries,
and the cleaned reviews with fingerprints but no text. A duplicate has the same creation second as its
original, so a batch is deduplicated only against stored reviews with matching creation seconds.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from reviewmart.operators.joins import fits_broadcast
from reviewmart.operators.keys import DimensionMembers, assign_surrogate_keys
from reviewmart.operators.membership import filter_matching_keys, filter_new_keys
from reviewmart.operators.ordered import quantile_blocks
from reviewmart.plans.load import dimensions
from reviewmart.plans.load.cleaning import (
    build_catalog_entries,
    clean_reviews,
    with_fingerprint,
    with_measures,
)
from reviewmart.plans.load.facts import (
    build_playtime_facts,
    build_review_facts,
    with_author_ids,
)
from reviewmart.plans.load.warehouse import (
    CATALOG_ENTRIES,
    LOADED_REVIEWS,
    IntegrityError,
    Warehouse,
)
from reviewmart.schemas import REVIEW_FIELDS, ROW_NO
from reviewmart.session import run_concurrently
from reviewmart.sources.scratch import materialize

logger = logging.getLogger(__name__)


def build_warehouse(
    raw_reviews: DataFrame, raw_catalog: DataFrame, location: str
) -> Warehouse:
    """Clean both exports and write the ten star schema tables to ``location``, replacing any previous load.

    The previous load stays readable until all tables are written and their keys are validated. Surrogate
    keys depend only on the data, so rerunning an interrupted load produces the same keys.
    """
    reviews = _prepare_reviews_for_load(
        raw_reviews, ranges_of=["timestamp_created", "author_steamid", "app_id"]
    )
    catalog_entries = build_catalog_entries(raw_catalog)
    warehouse = Warehouse(raw_reviews.sparkSession, location)
    warehouse.start_over()
    write_tasks = {
        LOADED_REVIEWS: partial(
            warehouse.append, LOADED_REVIEWS, reviews, in_ranges=True
        ),
        CATALOG_ENTRIES: partial(warehouse.append, CATALOG_ENTRIES, catalog_entries),
    }
    staged = run_concurrently(warehouse.spark, write_tasks)
    _append_to_star_schema(warehouse, staged[LOADED_REVIEWS])
    rows_loaded = warehouse.check_keys()
    warehouse.counters.update(
        {
            table: row_count
            for table, row_count in rows_loaded.items()
            if table.startswith("dim_")
        }
    )
    warehouse.commit()
    logger.info("rows loaded into %s: %s", location, rows_loaded)
    return warehouse


def ensure_warehouse(raw_catalog: DataFrame, location: str) -> None:
    """Initialise a warehouse with a catalog and no reviews, unless one already exists at ``location``."""
    warehouse = Warehouse(raw_catalog.sparkSession, location)
    if CATALOG_ENTRIES not in warehouse:
        warehouse.replace(CATALOG_ENTRIES, build_catalog_entries(raw_catalog))
        warehouse.declare_star()
        warehouse.commit()


def append_reviews(raw_reviews: DataFrame, location: str) -> Warehouse:
    """Incrementally load a batch of reviews, as if it had been appended to the initial export.

    Existing rows and ids are unchanged. The load is idempotent: already loaded reviews are identified by
    their fingerprint, so resending a batch or retrying an interrupted load creates no duplicates.
    """
    warehouse = Warehouse(raw_reviews.sparkSession, location)
    existing_reviews = warehouse.read_if_written(LOADED_REVIEWS)
    batch = _prepare_reviews_for_load(raw_reviews)
    if existing_reviews is not None:
        batch = filter_new_keys(
            materialize(batch), existing_reviews, ["written_second", "fingerprint"]
        )
    new_reviews = warehouse.append(LOADED_REVIEWS, batch)
    if (
        existing_reviews is not None
        and not filter_matching_keys(
            existing_reviews.select(ROW_NO), new_reviews, [ROW_NO]
        ).isEmpty()
    ):
        raise IntegrityError(
            "the delivery gives new reviews a row_no that is already in use"
        )
    _append_to_star_schema(warehouse, new_reviews)
    warehouse.commit()
    return warehouse


def extend_dimensions(
    warehouse: Warehouse, members: Mapping[str, DimensionMembers], reviews: DataFrame
) -> dict[str, DataFrame]:
    """Append any new ``members``, extracted from the stored ``reviews``, to their dimension tables.

    Returns the dimensions for looking up ``members``. A dimension too large to broadcast is filtered once to
    those members, so the facts of a small batch are not joined against the full table.
    """
    blocks = quantile_blocks(reviews, ROW_NO)

    def extend_dimension(table: str) -> DataFrame:
        if table not in warehouse or not warehouse.folders(table):
            return warehouse.append(
                table, assign_surrogate_keys(members[table], blocks=blocks)
            )
        existing = warehouse.read_with_layout(table)
        # Surrogate keys are contiguous, so the maximum id equals the row count.
        last_id = (
            warehouse.counters[table]
            if table in warehouse.counters
            else existing.count()
        )
        if not fits_broadcast(existing):
            existing = materialize(
                filter_matching_keys(existing, members[table].rows, members[table].key)
            )
        inserted = warehouse.append(
            table,
            assign_surrogate_keys(
                members[table], existing, blocks=blocks, last_id=last_id
            ),
        )
        warehouse.counters[table] = last_id + inserted.count()
        return existing.unionByName(inserted)

    return run_concurrently(
        warehouse.spark, {table: partial(extend_dimension, table) for table in members}
    )


def _prepare_reviews_for_load(
    raw_reviews: DataFrame, ranges_of: Sequence[str] = ()
) -> DataFrame:
    """Clean reviews and convert them to the stored schema. Undeclared columns are fingerprinted, then dropped."""
    reviews = with_fingerprint(clean_reviews(raw_reviews, ranges_of=ranges_of))
    declared_columns = [name for name in REVIEW_FIELDS if name in reviews.columns]
    return with_measures(
        reviews.selectExpr(
            ROW_NO,
            *declared_columns,
            "fingerprint",
            "timestamp_created AS written_second"
        )
    )


def _append_to_star_schema(warehouse: Warehouse, reviews: DataFrame) -> None:
    """Append the dimension members and fact rows derived from newly stored ``reviews``."""
    catalog_entries = warehouse.read(CATALOG_ENTRIES)
    dimension_tables = extend_dimensions(
        warehouse, dimensions.all_dimension_members(reviews, catalog_entries), reviews
    )
    if not fits_broadcast(dimension_tables["dim_author"]):
        reviews = materialize(
            with_author_ids(
                reviews.drop("fingerprint", "written_second"), dimension_tables
            )
        )
    write_tasks = {
        "fact_review": lambda: warehouse.append(
            "fact_review", build_review_facts(reviews, dimension_tables)
        ),
        "fact_playtime": lambda: warehouse.append(
            "fact_playtime",
            build_playtime_facts(reviews, catalog_entries, dimension_tables),
        ),
    }
    run_concurrently(warehouse.spark, write_tasks)
