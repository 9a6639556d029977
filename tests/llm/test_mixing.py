"""Tests that mixing targets match iterative budget redistribution and positions match the schedules' integrals."""

import random
from collections import Counter

import numpy as np
import pytest

from reviewmart.llm import queries
from reviewmart.llm.mixing import (
    assign_schedules_round_robin,
    restore_write_order,
    mix_documents,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_df

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def redistribute_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {source: 0 for source in sizes if not weights.get(source)}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        caps = {source: max_epochs * sizes[source] for source in uncapped}
        newly_capped = {
            source: caps[source]
            for source in uncapped
            if budget_per_weight * weights[source] > caps[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


@pytest.mark.parametrize(("budget", "max_epochs"), [(0.4, 1), (1.5, 2), (9, 3)])
def test_sampled_sizes_are_within_half_a_document_of_targets(spark, budget, max_epochs):
    rng = random.Random(6)
    weights = {
        "a": 3.0,
        "b": 1.0,
        "": 2.0,
        None: 5.0,
        "wordless": 1.0,
        "muted": 0.0,
        "absent": 4.0,
    }
    sources = ["a", "a", "a", "b", "b", "b", "b", "", None, "muted", "unscheduled"]
    rows = [
        (doc_id, "w " * rng.randint(0, 40), rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += rows[:20] + [
        (None, "no id", "a"),
        (1, None, "wordless"),
        (2, " \n", "wordless"),
    ]
    schedules_df = make_df(
        spark,
        [(source, [weight, weight]) for source, weight in weights.items()],
        SCHEDULES_SCHEMA,
    )
    sequence_df, targets_df = mix_documents(
        make_df(spark, rows, DOCS_SCHEMA),
        schedules_df,
        budget=budget,
        max_epochs=max_epochs,
    )

    sizes = Counter()
    sampled_sizes = Counter()
    sampled_rows = [tuple(row[:3]) for row in sequence_df.collect()]
    for totals, documents in ((sizes, rows), (sampled_sizes, sampled_rows)):
        for _, text, source in documents:
            totals[source] += len((text or "").split())
    targets = redistribute_budget(sizes, weights, budget, max_epochs)
    assert_same_rows(
        targets_df.collect(),
        [(source, sizes[source], target) for source, target in targets.items()],
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert not Counter(sampled_rows) - Counter(rows * max_epochs) and all(
        text.strip() for _, text, _ in sampled_rows
    )


def test_sequence_follows_time_varying_weights(spark):
    weights = {
        "fading": [4.0, 1.0, 0.0, 0.0],
        "late": [0.0, 0.0, 1.0, 5.0],
        "steady": [1.0] * 4,
    }
    docs_df = make_df(
        spark,
        [
            (doc_id, "one two", source)
            for doc_id, source in enumerate(list(weights) * 1000)
        ],
        DOCS_SCHEMA,
    )
    schedules_df = make_df(spark, weights.items(), SCHEDULES_SCHEMA)
    sequence = mix_documents(
        docs_df, schedules_df, budget=1, max_epochs=4
    ).sequence.collect()

    positions = np.array([row.position for row in sequence])
    assert (np.diff(positions) >= 0).all() and np.abs(
        positions - 2 * np.arange(len(sequence)) - 1
    ).max() <= 3
    time_grid = np.linspace(0, 3, 30_001)
    cumulative_weights = {
        source: np.cumsum(np.interp(time_grid, range(4), knots))
        for source, knots in weights.items()
    }
    total = sum(cumulative_weights.values())
    for source in weights:
        expected_counts = (
            np.interp(
                positions / 6000,
                total / total[-1],
                cumulative_weights[source] / total[-1],
            )
            * 3000
        )
        assert (
            np.abs(
                np.cumsum([row.source == source for row in sequence]) - expected_counts
            ).max()
            <= 1
        )
    assert (
        mix_documents(
            docs_df.repartition(7), schedules_df, budget=1, max_epochs=4
        ).sequence.collect()
        == sequence
    )
    assert (
        mix_documents(
            docs_df, schedules_df, budget=1, max_epochs=4, seed=1
        ).sequence.collect()
        != sequence
    )


def test_restores_write_order_of_stored_sequence(spark, tmp_path):
    sequence_df = (
        spark.range(0, 3000, numPartitions=3)
        .filter("id % 100 = 0 OR id > 1500")
        .selectExpr("id AS _metadata")
    )
    sequence_df.write.parquet(f"{tmp_path}/sequence")
    stored_df = spark.read.parquet(f"{tmp_path}/sequence")
    assert (
        restore_write_order(stored_df).collect()
        == restore_write_order(sequence_df).collect()
        == sequence_df.collect()
    )
    assert stored_df.collect() != sequence_df.collect()


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark,
        [(0, "x", source) for source in ("b", None, "\U0001f3ae", "B", "Ａ", "b")],
        DOCS_SCHEMA,
    )
    expected = [
        (None, [2, 2]),
        ("B", [1, 1]),
        ("b", [2, 2]),
        ("Ａ", [3, 3]),
        ("\U0001f3ae", [1, 1]),
    ]
    assert (
        collect_sorted_rows(
            assign_schedules_round_robin(docs_df, [[1, 1], [2, 2], [3, 3]])
        )
        == expected
    )


@pytest.mark.parametrize(
    "weights", [[[1.0]], [[1.0, -1.0]], [[1.0, None]], [None], [[1.0, 1.0], [1.0, 1.0]]]
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        schedules_df = make_df(
            spark, [("a", knots) for knots in weights], SCHEDULES_SCHEMA
        )
        mix_documents(
            make_df(spark, [], DOCS_SCHEMA), schedules_df, budget=1, max_epochs=1
        )


def test_default_mix_meets_targets_on_sample_data(spark, sample_data, sample_docs):
    source_by_id = {doc["doc_id"]: doc["source"] for doc in sample_docs}
    size_by_id = {
        doc["doc_id"]: len(doc["text"].encode().split()) for doc in sample_docs
    }
    actual = queries.mixed_documents(spark, sample_data).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in actual:
        sizes[source_by_id[row.doc_id]] += size_by_id[row.doc_id]
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
    targets = redistribute_budget(
        sizes, dict(zip(sorted(sizes), [3, 1, 2] * len(sizes))), 1.5, 2
    )
    expected = [
        (doc_id, size_by_id[doc_id], sizes[source], targets[source])
        for doc_id, source in source_by_id.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max(size_by_id.values()) / 2
        for source in sizes
    )
