"""Test suffix sorting against Python's sort, and substring deduplication against a brute-force sliding window."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from reviewmart.llm import blocks, exchange, frequencies, queries, substring_dedup
from reviewmart.llm.substring_dedup import remove_duplicate_substrings
from reviewmart.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, make_df, random_words


def brute_force(rows, length: int) -> list[tuple]:
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window, results = {}, []
    for rank, text in sorted(texts, reverse=True):
        min_rank_by_window.update(
            {
                text[offset : offset + length]: rank
                for offset in range(len(text) - length + 1)
            }
        )
    for (doc_id, _), (rank, text) in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if min_rank_by_window[text[offset : offset + length]] < rank:
                duplicate_mask[offset : offset + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (doc_id, len(text), len(text) - len(deduplicated), spans, deduplicated)
        )
    return results


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"\0" * 200,
        b"ab" * 700,
        b"\xff" * 97,
        bytes(random.Random(1).choices(b"\0\1\xff", k=700)) * 3,
    ],
    ids=["empty", "one byte", "zeros", "periodic", "highest byte", "long repeats"],
)
@pytest.mark.parametrize("bucket_size", [50, 10_000])
def test_sorted_buckets_concatenate_to_suffix_array(text, bucket_size):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size
    )
    assert [pos for bucket in buckets for pos in bucket] == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize(
    ("length", "common_anchor", "fan_out"),
    [(50, 10**6, 99), (50, 4, 99), (50, 4, 2), (8, 20, 99), (130, 20, 99)],
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, length, common_anchor, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(frequencies, "KEYS_PER_BUCKET", 4000)
    monkeypatch.setattr(substring_dedup, "FRAGMENTS_PER_SHARD", 3000)
    monkeypatch.setattr(substring_dedup, "COMMON_ANCHOR", common_anchor)
    rng = random.Random(length + common_anchor)
    original = random_words(rng, 120)
    line = "é€ ".join(random_words(rng, 20))
    unique = " ".join(random_words(rng, 30_000, 10**9))
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 12)))
        for _ in range(40)
    ]
    texts += [
        " ".join(
            [*random_words(rng, 5), line[rng.randrange(9) :], *random_words(rng, 5)]
        )
        for _ in range(40)
    ]
    texts += [
        "".join(rng.choices("ab", [30, 1], k=rng.randrange(300))) for _ in range(30)
    ]
    texts += [
        unique,
        unique[-length:],
        unique[100 : 99 + length],
        unique[500:520],
        unique[520 : 500 + length],
    ]
    texts += EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        *rows[:5],
        (None, texts[0]),
        (None, "only here " * 30),
        (None, "only here " * 30),
        (rows[0][0], line),
    ]

    docs_df = make_df(spark, rows).selectExpr(
        "*", "'old' AS spans", "'other' AS content"
    )
    result_df = (
        remove_duplicate_substrings(docs_df, length)
        .filter("content = 'other'")
        .drop("text", "content")
    )
    assert_same_rows(result_df.collect(), brute_force(rows, length))


def test_repeated_passages_match_brute_force_on_sample_data(
    spark, sample_data, sample_docs
):
    expected = [
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in brute_force(
            [(doc["doc_id"], doc["text"]) for doc in sample_docs], 50
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_data)) == sorted(
        expected
    )
