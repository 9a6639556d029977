"""Compare approximate aggregates with exact results, on edge cases and on data large enough to make sketches lossy."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from reviewmart.plans.analytics import estimates, queries
from reviewmart.plans.inputs import InputTables
from tests.comparing import collect_sorted_rows
from tests.rows import moment


@pytest.fixture(
    scope="module",
    params=["awkward_data", "sample_data", None],
    ids=["awkward", "sample", "many"],
)
def data_dir(request):
    return request.param and request.getfixturevalue(request.param)


@pytest.fixture
def estimate(spark, data_dir):
    """Return a function that runs a query on data_dir if set, or its underlying job on generated rows otherwise."""
    return lambda query, job: query(spark, data_dir) if data_dir else job()


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    if data_dir:
        tables = InputTables(spark, data_dir)
        return tables.reviews, tables.entries
    reviews = spark.range(200_000, numPartitions=8).selectExpr(
        "id AS row_no",
        "bigint(pow(50000, pmod(xxhash64(id), 100000) / 100000)) AS app_id",
        "pmod(xxhash64(id, 'author'), 120000) AS author_steamid",
        "IF(id % 4 = 0, 1500000000L, 1600000000L) AS timestamp_created",
        "exp(pmod(xxhash64(id, 'minutes'), 100000) / 10000) AS author_playtime_forever",
    )
    genres = expr("concat('All, Third ', id % 3, ', Fifth ', id % 5, ';Ignored')")
    return reviews, spark.range(2, 50_000).select(
        col("id").alias("app_id"), genres.alias("genres")
    )


@pytest.fixture(scope="module")
def facts(inputs):
    """Return a (game, year, author, playtime, subgenres) tuple for each review."""
    reviews, entries = inputs
    primary_genres = {row.app_id: row.genres.split(";")[0] for row in entries.collect()}
    subgenres = {
        game: {tag.lstrip(" ") for tag in genre.split(",")}
        for game, genre in primary_genres.items()
    }
    rows = reviews.select(
        "app_id", "timestamp_created", "author_steamid", "author_playtime_forever"
    ).collect()
    return [
        (game, moment(ts).year, author, minutes, subgenres.get(game, ()))
        for game, ts, author, minutes in rows
    ]


def test_distinct_authors(estimate, inputs, facts, tmp_path):
    expected = defaultdict(set)
    for game, year, author, _, _ in facts:
        for group in ((game, year), (game, None), (None, year), (None, None)):
            expected[group].add(author)
    sketches = estimates.store_author_sketches(inputs[0], str(tmp_path)).read(
        estimates.AUTHOR_SKETCHES
    )
    result_df = estimate(
        queries.approx_distinct_authors,
        lambda: estimates.estimate_distinct_authors(sketches),
    )
    actual = {
        (game, year): author_count for game, year, author_count in result_df.collect()
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[group] - len(authors)) <= max(2, 0.05 * len(authors))
        for group, authors in expected.items()
    )
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 20_000


def test_playtime_quantiles(estimate, inputs, facts):
    playtimes = defaultdict(list)
    for *_, minutes, subgenres in facts:
        for subgenre in subgenres:
            playtimes[subgenre].append(minutes)
    actual = collect_sorted_rows(
        estimate(
            queries.approx_playtime_quantiles,
            lambda: estimates.playtime_quantiles(*inputs),
        )
    )
    assert [row[:2] for row in actual] == sorted(
        (subgenre, len(values)) for subgenre, values in playtimes.items()
    )
    for subgenre, _, *quantiles in actual:
        values = np.array(playtimes[subgenre])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert (
                (values < value).mean() - 0.002
                <= probability
                <= (values <= value).mean() + 0.002
            )


def test_heavy_hitter_games(estimate, inputs, facts):
    year_counts = defaultdict(int)
    game_counts = defaultdict(int)
    for game, year, *_ in facts:
        year_counts[year] += 1
        game_counts[year, game] += 1
    actual = estimate(
        queries.approx_heavy_games, lambda: estimates.heavy_hitter_games(inputs[0])
    ).collect()
    assert {
        key for key, n in game_counts.items() if 100 * n >= year_counts[key[0]]
    } <= {row[:2] for row in actual}
    for year, game, review_count, year_total in actual:
        assert year_total == year_counts[year]
        assert game_counts[year, game] >= 0.008 * year_total
        assert abs(review_count - game_counts[year, game]) <= 0.002 * year_total


def test_genre_audience_overlap(estimate, inputs, facts):
    audience = defaultdict(set)
    for _, _, author, _, subgenres in facts:
        for subgenre in subgenres:
            audience[subgenre].add(author)
    actual = collect_sorted_rows(
        estimate(
            queries.approx_genre_audience_overlap,
            lambda: estimates.genre_audience_overlap(*inputs),
        )
    )
    assert [row[:2] for row in actual] == list(combinations(sorted(audience), 2))
    for genre_a, genre_b, approx_union, approx_intersection in actual:
        union = len(audience[genre_a] | audience[genre_b])
        intersection = len(audience[genre_a] & audience[genre_b])
        assert max(
            abs(approx_union - union), abs(approx_intersection - intersection)
        ) <= max(3, 0.05 * union)
        assert 0 <= approx_intersection <= approx_union
