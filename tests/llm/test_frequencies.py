"""Tests for the corpus-wide key counts returned to each block, both directly and through relay stages."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from reviewmart.llm import blocks, exchange, frequencies
from reviewmart.llm.spans import ODD_MULTIPLIER
from tests.llm.corpus import make_df


@pytest.mark.parametrize(
    "fan_out", [4096, 6, 3], ids=["direct", "one relay", "three relays"]
)
def test_counts_match_across_blocks_and_only_singleton_keys_have_count_one(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 300)
    monkeypatch.setattr(frequencies, "KEYS_PER_BUCKET", 100)
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    rng = random.Random(2)
    numbers = [
        rng.choice([7, rng.randrange(100), rng.randrange(5000)]) for _ in range(3000)
    ]
    corpus = blocks.BlockStore(make_df(spark, enumerate(map(str, numbers))))

    def compute_keys(rows: pa.Table):
        return rows["text"].cast(pa.uint64()).to_numpy() * ODD_MULTIPLIER

    def decode_block_counts(
        block_id: int, rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        numbers_in_key_order = (
            rows["text"].take(compute_keys(rows).argsort()).cast(pa.int64()).unique()
        )
        return pa.table(
            {
                "number": numbers_in_key_order,
                "count": frequencies.decode_frequencies(messages),
            }
        )

    messages = frequencies.count_keys(corpus, compute_keys, bytes_per_key=6)
    actual = (
        corpus.visit(messages, decode_block_counts, "number long, count long")
        .distinct()
        .collect()
    )
    exact_counts = Counter(numbers)
    assert sorted(number for number, _ in actual) == sorted(exact_counts)
    assert all(
        count == pytest.approx(exact_counts[number], rel=0.25)
        for number, count in actual
    )
