"""Tests for streaming deduplication across batches and restarts, checked against grouping by full text."""

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from reviewmart.llm import exact_dedup
from reviewmart.llm.exact_dedup import Deduplicator
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_arrow_docs

LONG_TEXT = "long text " * 200_000
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=100),
    *[
        (5, "a b"),
        (3, "a \t\n b"),
        (4, " a b"),
        (6, "A b"),
        (7, "a b"),
        (3, "a b"),
        (None, "a\rb"),
    ],
    *[
        (None, "nameless"),
        (None, "nameless"),
        (9, LONG_TEXT),
        (8, LONG_TEXT + "\n"),
        (2, LONG_TEXT + "x"),
    ],
]
RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), not rank)
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "new docs").mkdir()
    return tmp_path / "new docs"


@pytest.fixture
def reopen(spark, landing, tmp_path):
    return lambda: Deduplicator(spark, str(landing), f"{tmp_path}/state")


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_state_persists_across_batches_and_restarts_and_keeps_smallest_id(
    landing, reopen
):
    assert reopen().catch_up().state().isEmpty()
    for file_no, rows in enumerate([ROWS[:14], ROWS[15:21]]):
        pq.write_table(make_arrow_docs(rows), landing / f"{file_no}.parquet")
    state_df = reopen().catch_up(files_per_batch=1).state()
    assert state_df.filter("keeper.id = 3").first().keeper.file.endswith("/1.parquet")
    pq.write_table(make_arrow_docs([ROWS[14], *ROWS[21:]]), landing / "2.parquet")
    assert_same_rows(
        collect_sorted_rows(reopen().decisions(), *RESULT_COLUMNS), brute_force(ROWS)
    )


def test_ingests_file_with_old_modification_time_after_restart(landing, reopen):
    recent = [(5, "a b"), (6, "c")]
    backfill = [(3, "a  b"), (7, "d"), (8, "d")]
    pq.write_table(make_arrow_docs(recent), landing / "recent.parquet")
    reopen().catch_up()
    pq.write_table(make_arrow_docs(backfill), landing / "backfill.parquet")
    os.utime(landing / "backfill.parquet", (1, 1))
    assert_same_rows(
        collect_sorted_rows(reopen().decisions(), *RESULT_COLUMNS),
        brute_force(recent + backfill),
    )


def test_resolves_hash_collisions_by_comparing_bytes(landing, reopen, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "digest_of",
        lambda text: (length(text) % 3).cast("string").cast("binary"),
    )
    pq.write_table(make_arrow_docs(ROWS), landing / "all.parquet")
    assert_same_rows(
        collect_sorted_rows(reopen().decisions(), *RESULT_COLUMNS), brute_force(ROWS)
    )
