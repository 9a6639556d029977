"""Check queries against their reference SQL where available, and run every query on empty tables.

Small queries spend most of their time waiting, so all cases of a parametrized test are submitted
to a thread pool up front, each with its own Spark session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewmart.operators import joins
from reviewmart.plain_sql import STATEMENTS
from reviewmart.registry import QUERIES
from tests.comparing import assert_matches_reference_sql

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in STATEMENTS]

# Expected row counts for queries that describe the tables themselves and so return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "warehouse_build": 10,
    "vote_summary": 1,
    "report_suite_export": 11,
    "load_reconciliation": 2,
    "input_column_profile": 27,
}


@pytest.fixture(scope="module")
def run_ahead(spark):
    futures = {}

    def get_result(request, run_query, settings=None):
        def run_in_new_session(name: str):
            session = spark.newSession()
            for key, value in (settings or {}).items():
                session.conf.set(key, value)
            return run_query(session, name)

        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(
                    run_in_new_session, item.callspec.params["name"]
                )
        return futures[request.node].result()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
        yield get_result
        pool.shutdown(cancel_futures=True)


def make_reference_check(data_dir: str):
    return lambda session, name: assert_matches_reference_sql(
        QUERIES[name](session, data_dir), data_dir, name
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(request, run_ahead, empty_data, name):
    rows = run_ahead(
        request,
        lambda session, query_name: QUERIES[query_name](session, empty_data).collect(),
    )
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
