"""Test that each batch is applied exactly once, even if its job is interrupted or rerun."""

import pytest

from reviewmart.plans.inputs import InputTables
from reviewmart.plans.maintenance import current, staging, summary
from reviewmart.sources.deliveries import split_into_deliveries
from reviewmart.sources.store import TableStore
from tests.comparing import collect_sorted_rows

REVIEWS = ("raw_reviews", "review_feed")
CATALOG = ("raw_catalog", "catalog_feed")

MERGED_TABLES = {
    table.name: table
    for table in (
        current.CURRENT_REVIEWS,
        current.CURRENT_GAMES,
        summary.MONTHLY_TOTALS,
    )
}
JOBS = {
    "current_review": (current.store_current_reviews, current.upsert_reviews, REVIEWS),
    "current_game": (current.store_current_games, current.upsert_games, CATALOG),
    "monthly_total": (summary.build_summary, summary.refresh_summary, REVIEWS),
    "dim_author": (staging.register_authors, staging.register_authors, REVIEWS),
}


def read_table_rows(store: TableStore, table: str) -> list[tuple]:
    return collect_sorted_rows(
        MERGED_TABLES[table].read(store)
        if table in MERGED_TABLES
        else store.read(table)
    )


@pytest.mark.parametrize("table", JOBS)
def test_incremental_load_with_failure_and_replay_matches_single_batch(
    spark, awkward_data, tmp_path, stop_once, table
):
    initialize, apply_batch, input_names = JOBS[table]
    export, feed = (
        getattr(InputTables(spark, awkward_data), name) for name in input_names
    )
    single_batch_dir = f"{tmp_path}/at_once"
    incremental_dir = f"{tmp_path}/in_parts"
    initialize(export, single_batch_dir)
    expected = read_table_rows(apply_batch(feed, single_batch_dir), table)
    initial_rows = read_table_rows(initialize(export, incremental_dir), table)
    first_batch, second_batch = split_into_deliveries(feed, 2)

    stop_once("commit")
    with pytest.raises(InterruptedError):
        apply_batch(first_batch, incremental_dir)
    assert (
        read_table_rows(TableStore(spark, incremental_dir), table)
        == initial_rows
        != expected
    )

    for batch in (first_batch, second_batch, feed):
        apply_batch(batch, incremental_dir)
    assert read_table_rows(TableStore(spark, incremental_dir), table) == expected
