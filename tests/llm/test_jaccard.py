"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from reviewmart.llm import blocks, frequencies, jaccard, overlaps
from reviewmart.llm.jaccard import NearDuplicates
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, make_df, random_words


def brute_force(rows, width: int, threshold: str) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    min_similarity = Fraction(threshold)
    for a, b in combinations(range(len(rows)), 2):
        if (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) and overlap >= min_similarity * len(shingle_sets[a] | shingle_sets[b]):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in components
    ]
    return [
        (row[0], len(shingles), min_id, len(members))
        for row, shingles, min_id, members in zip(
            rows, shingle_sets, min_ids, components
        )
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate edited copies above and below any threshold, transitively linked chains, and shared passages."""
    rng = random.Random(seed)
    word_lists, passage = [], random_words(rng, 40)
    for length, num_copies in [(100, 90), (60, 25), (200, 10), (30, 10), (12, 6)]:
        original = random_words(rng, length)
        word_lists += [
            apply_random_edits(rng, original, rng.randint(0, length // 15 + 1))
            for _ in range(num_copies)
        ]
    for _ in range(25):
        word_lists.append(
            apply_random_edits(
                rng,
                word_lists[-1] if len(word_lists[-1]) > 100 else random_words(rng, 150),
                2,
            )
        )
    word_lists += [passage + random_words(rng, rng.randint(0, 12)) for _ in range(40)]
    word_lists += [
        random_words(rng, rng.randint(1, 14), vocabulary=2) for _ in range(60)
    ]
    texts = (
        [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["É x", "é X", "É X"]
    )
    rows = list(zip(rng.sample(range(-100, 10_000), len(texts)), texts))
    return (
        rows
        + rows[:3]
        + [
            (None, texts[0].upper()),
            (None, "all alone"),
            (rows[0][0], "same id, other text"),
        ]
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    ("width", "threshold", "crowd"),
    [(4, "0.85", 3), (5, "0.8", 10**6), (1, "0.5", 12), (3, "1", 12)],
)
def test_clusters_match_brute_force_with_and_without_leaders(
    spark, monkeypatch, width, threshold, crowd
):
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(frequencies, "KEYS_PER_BUCKET", 3000)
    rows = make_near_duplicate_corpus(width)
    clusters_df = NearDuplicates(
        make_df(spark, rows), words=width, threshold=float(threshold)
    ).classes()
    assert_same_rows(clusters_df.collect(), brute_force(rows, width, threshold))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix: str, *spans: range) -> str:
        return " ".join(f"{prefix}{number}" for span in spans for number in span)

    rows = [(1, make_text("a", range(100))), (2, make_text("a", range(85)))]
    rows += [(3, make_text("b", range(100))), (4, make_text("b", range(84)))]
    rows += [
        (5, make_text("c", range(200_000))),
        (6, make_text("c", range(170_000), range(-1, 0))),
    ]
    clusters_df = NearDuplicates(
        make_df(spark, rows), words=1, threshold=0.85
    ).classes()
    assert collect_sorted_rows(clusters_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
    ]


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    verify_pairs = jaccard._PrefixJoin._verified
    monkeypatch.setattr(
        jaccard._PrefixJoin,
        "_verified",
        lambda join, pairs_df: pair_counts.append(pairs_df.count())
        or verify_pairs(join, pairs_df),
    )
    rng = random.Random(1)
    original = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, doc_id % 3)))
        for doc_id in range(3000)
    ]
    assert (
        collect_sorted_rows(NearDuplicates(make_df(spark, rows)).survivors())
        == rows[:1]
    )
    assert sum(pair_counts) < 2 * len(rows)


def test_copies_with_repeated_edits_cluster_with_original_in_few_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    verify_pairs = jaccard._PrefixJoin._verified
    monkeypatch.setattr(
        jaccard._PrefixJoin,
        "_verified",
        lambda join, pairs_df: pair_counts.append(pairs_df.count())
        or verify_pairs(join, pairs_df),
    )
    rng = random.Random(2)
    original = random_words(rng, 220)
    copies = [apply_random_edits(rng, original, 4) for _ in range(500)]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([original, *copies, *copies])
    ]
    clusters_df = NearDuplicates(
        make_df(spark, rows), words=4, threshold=0.85
    ).classes()
    assert collect_sorted_rows(clusters_df, "component_id") == [(0,)] * len(rows)
    assert sum(pair_counts) < len(rows)


def test_large_group_without_original_matches_brute_force_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(overlaps, "SHINGLES_PER_TILE", 20_000)
    rng = random.Random(3)
    original = random_words(rng, 200)
    rows = list(
        enumerate(
            [
                " ".join(apply_random_edits(rng, original, rng.randint(3, 6)))
                for _ in range(120)
            ]
            * 2
        )
    )
    clusters_df = NearDuplicates(
        make_df(spark, rows), words=4, threshold=0.85
    ).classes()
    assert_same_rows(clusters_df.collect(), brute_force(rows, 4, "0.85"))
