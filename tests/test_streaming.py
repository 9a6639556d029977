"""Tests for streaming jobs across micro-batches, failures and restarts. The malformed CSV record is intentional."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewmart.plans.load.build import build_warehouse
from reviewmart.plans.load.warehouse import Warehouse
from reviewmart.schemas import REVIEW_FIELDS
from reviewmart.sources.store import TableStore
from reviewmart.streaming import (
    feeds,
    loading,
    opinions,
    queries,
    responses,
    sittings,
    totals,
)
from reviewmart.streaming.feeds import read_feed, start
from tests.comparing import collect_sorted_rows
from tests.rows import (
    DAY,
    NEW_YEAR_2020,
    TABLE_FIELDS,
    make_arrow_table,
    make_csv_records,
    make_df,
    make_game,
    moment,
    review,
    write_csv,
)


class LandingZone:
    """Input directory for one feed, exposed as a streaming DataFrame."""

    def __init__(self, spark, base_dir, table: str):
        self._folder = base_dir / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_feed(spark, str(self._folder), TABLE_FIELDS[table])

    def deliver(self, *rows: dict) -> None:
        pq.write_table(make_arrow_table(self._table, rows), self._folder / ".arriving")
        (self._folder / ".arriving").rename(
            self._folder / f"{next(self._numbers)}.parquet"
        )


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path, "review_feed")


@pytest.fixture
def location(tmp_path):
    return f"{tmp_path}/store"


@pytest.fixture
def catch_up(spark, location):
    def run(job) -> TableStore:
        start(spark, job, state_partitions=2).awaitTermination()
        return TableStore(spark, location)

    return run


@pytest.fixture(params=[False, True], ids=["before commit", "after commit"])
def catch_up_with_a_stop(request, catch_up, stop_once):
    """Fail the next micro-batch just before or just after its commit, so that Spark replays it on restart."""

    def run(job) -> TableStore:
        stop_once("commit", after=request.param)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            catch_up(job)
        return catch_up(job)

    return run


def test_daily_counts_process_late_rows_and_duplicates_exactly_once(
    feed, location, catch_up, catch_up_with_a_stop
):
    years_later = moment(NEW_YEAR_2020 + 900 * DAY)
    feed.deliver(review(2, received_at=years_later), review(1))
    initial_store = catch_up(totals.count_by_day_written(feed.stream, location))
    assert collect_sorted_rows(totals.daily_game_reviews(initial_store)) == [
        (10, date(2020, 1, 1), 1, 0, 0)
    ]

    feed.deliver(review(3), review(4, recommended=False, received_at=years_later))
    catch_up_with_a_stop(totals.count_by_day_written(feed.stream, location))
    feed.deliver(review(5, recommended=False))
    final_store = catch_up(totals.count_by_day_written(feed.stream, location))
    assert collect_sorted_rows(totals.daily_game_reviews(final_store)) == [
        (10, date(2020, 1, 1), 2, 1, 1)
    ]


def test_running_stream_updates_result_after_each_batch(spark, feed, location):
    original_conf = spark.conf.getAll
    query = start(
        spark,
        totals.count_by_language(feed.stream, location),
        every="100 milliseconds",
        state_partitions=2,
    )
    try:
        assert spark.conf.getAll == original_conf
        input_rows = [review(1), review(2), review(3, recommended=False)]
        for row, expected in zip(input_rows, [(1, 100, 0), (1, 100, 0), (2, 50, 50)]):
            feed.deliver(row)
            query.processAllAvailable()
            assert collect_sorted_rows(
                totals.language_sentiment(TableStore(spark, location))
            ) == [("english", *expected)]
    finally:
        query.stop()


def test_late_review_merges_two_sessions(feed, location, catch_up):
    def make_review_at(row_no: int, offset_seconds: int) -> dict:
        return review(row_no, timestamp_created=NEW_YEAR_2020 + offset_seconds)

    feed.deliver(
        make_review_at(1, -1), make_review_at(2, 3599), make_review_at(3, 5400)
    )
    assert (
        sittings.author_sittings(
            catch_up(sittings.track_sittings(feed.stream, location))
        ).count()
        == 3
    )
    feed.deliver(make_review_at(4, 1799))
    sessions_df = sittings.author_sittings(
        catch_up(sittings.track_sittings(feed.stream, location))
    )
    expected = [(moment(NEW_YEAR_2020 + 3599), 3), (moment(NEW_YEAR_2020 + 5400), 1)]
    assert collect_sorted_rows(sessions_df, "session_end", "reviews") == expected


def test_each_opinion_change_emits_one_event(
    spark, feed, location, catch_up, catch_up_with_a_stop
):
    def make_version(row_no: int, updated_at: int, recommended: bool) -> dict:
        return review(row_no, timestamp_updated=updated_at, recommended=recommended)

    export_df = make_df(
        spark, "game_reviews", [make_version(50, 10, True), make_version(51, 10, False)]
    )
    opinions.seed_versions(export_df, location)
    feed.deliver(
        make_version(1, 10, False),
        make_version(2, 30, False),
        make_version(3, 20, True),
        make_version(4, 30, True),
    )
    catch_up(opinions.detect_opinion_changes(feed.stream, location))
    opinions.seed_versions(export_df, location)
    feed.deliver(
        make_version(5, 30, False),
        make_version(6, 40, False),
        make_version(7, 50, True),
        make_version(7, 50, True),
    )
    events_df = catch_up_with_a_stop(
        opinions.detect_opinion_changes(feed.stream, location)
    ).read(opinions.OPINION_CHANGES)
    assert collect_sorted_rows(
        events_df, "row_no", "recommended", "previous_updated"
    ) == [(2, False, 10), (7, True, 40)]


def test_response_counts_are_independent_of_arrival_order(
    spark, tmp_path, feed, location, catch_up, catch_up_with_a_stop
):
    catalog_feed = LandingZone(spark, tmp_path, "catalog_feed")

    def build_job():
        return responses.track_responses(catalog_feed.stream, feed.stream, location)

    feed.deliver(review(1), review(2, timestamp_created=NEW_YEAR_2020 + 7 * DAY))
    catch_up(build_job())
    catalog_feed.deliver(
        make_game(1),
        make_game(2, changed_at=moment(NEW_YEAR_2020 + 0.5)),
        make_game(3, 20),
    )
    catch_up(build_job())
    catalog_feed.deliver(make_game(1))
    feed.deliver(
        review(3), review(4, timestamp_created=NEW_YEAR_2020 + DAY, recommended=False)
    )
    result_df = responses.change_responses(catch_up_with_a_stop(build_job()))
    assert collect_sorted_rows(result_df, "row_no", "reviews", "negative_reviews") == [
        (1, 2, 1),
        (2, 2, 1),
        (3, 0, 0),
    ]


def test_feed_appends_to_warehouse_built_from_export(
    spark, feed, location, catch_up_with_a_stop
):
    build_warehouse(
        make_df(spark, "game_reviews", [review(0)]),
        make_df(spark, "game_catalog", [make_game(0)]),
        location,
    )
    feed.deliver(review(10), review(11, author_steamid=7))
    catch_up_with_a_stop(loading.load_feed(feed.stream, location))
    facts_df = Warehouse(spark, location).joined_facts()
    assert collect_sorted_rows(facts_df, "review_id", "author_id", "developer_id") == [
        (1, 1, 1),
        (12, 2, 1),
    ]


def test_csv_backlog_respects_files_per_batch_limit(spark, awkward_data, monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(loading, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(loading, "open_csv_export", lambda spark, paths, fields: paths)
    monkeypatch.setattr(
        loading, "_stage", lambda store, paths: batch_sizes.append(len(paths))
    )
    queries.stream_csv_intake(spark, awkward_data)
    assert batch_sizes == [1] * 6


def test_each_csv_file_is_ingested_exactly_once(
    spark, tmp_path, location, monkeypatch, catch_up, catch_up_with_a_stop
):
    monkeypatch.setattr(feeds, "BATCHES_PER_COMPACTION", 2)
    csv_dir = tmp_path / "csv"
    columns = list(REVIEW_FIELDS)
    write_csv(
        csv_dir / "a.csv",
        [
            *make_csv_records(
                columns, [review(0), review(1), review(2, language=None)]
            ),
            "too,short",
        ],
    )
    catch_up(loading.ingest_csv_files(spark, str(csv_dir), location))
    write_csv(
        csv_dir / "b [copy] {2}.csv",
        make_csv_records(columns, [review(3, timestamp_created=5)]),
    )
    write_csv(csv_dir / "c.csv", make_csv_records(columns[1:], [review(4)]))
    store = catch_up_with_a_stop(
        loading.ingest_csv_files(spark, str(csv_dir), location)
    )
    assert [row[1:] for row in collect_sorted_rows(loading.read_ledger(store))] == [
        (True, 4, 1, 1, 2, NEW_YEAR_2020),
        (True, 1, 0, 0, 1, 5),
        (False, 1, 1, 0, 0, None),
    ]
    assert (
        store.read(loading.STAGED_REVIEWS).count(),
        store.read(loading.REJECTED_REVIEWS).count(),
    ) == (3, 2)
    assert len(store.folders(loading.STAGED_REVIEWS)) == 1
