"""Tests for each stage of the corpus pipeline, using injected invalid and duplicate rows."""

import random
from collections import Counter
from pathlib import Path

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reviewmart.sources.scratch import materialize, get_checkpoint_dir
from tests.llm.corpus import make_df

# The extra columns deliberately collide with names that the operators use internally.
SCHEMA = "doc_id long, text string, lang string, source string, score int, file int, position int, `row.id` int"


def random_text(rng: random.Random, language: str, num_words: int = 120) -> str:
    letters = {"en": "theandsw", "fi": "äöykluij"}[language]
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def test_each_stage_removes_only_its_injected_rows(spark, model_path):
    rng = random.Random(9)
    clean_rows = [
        (doc_id, random_text(rng, lang), lang, rng.choice(["a", "b", None]))
        for doc_id, lang in enumerate(["en", "fi"] * 30)
    ]
    clean_rows += [
        (None, random_text(rng, "fi"), None, "a"),
        (60, random_text(rng, "en", 3000), None, "b"),
    ]
    injected_by_stage = [
        [(100, None, "en", "a"), (101, "", None, None), (102, "12 34 !!", "fi", "b")],
        [clean_rows[1], (110, clean_rows[2][1].replace(" ", " \n"), "en", "b")],
        [
            (120, clean_rows[3][1] + " jää", "fi", "a"),
            (121, clean_rows[4][1].upper(), "en", "a"),
        ],
    ]
    rows = [(*row, 1, 2, 3, None) for row in clean_rows + sum(injected_by_stage, [])]
    docs_df = make_df(spark, rows, SCHEMA)
    expected_dtypes, remaining_counts = docs_df.dtypes, Counter(rows)
    for (_, stage), removed_rows in zip(corpus_pipeline.STAGES, injected_by_stage):
        docs_df = materialize(stage(spark, docs_df, "unused"))
        remaining_counts -= Counter((*row, 1, 2, 3, None) for row in removed_rows)
        assert (
            docs_df.dtypes == expected_dtypes
            and Counter(map(tuple, docs_df.collect())) == remaining_counts
        )

    mixed_df = materialize(corpus_pipeline.mix_sources(spark, docs_df, "unused"))
    mixed_counts = Counter(map(tuple, mixed_df.collect()))
    assert (
        mixed_df.dtypes == expected_dtypes
        and set(mixed_counts) <= set(remaining_counts)
        and set(mixed_counts.values()) <= {1, 2}
    )
    sampled_words, available_words = (
        sum(len(row[1].split()) for row in counts.elements())
        for counts in (mixed_counts, remaining_counts)
    )
    assert abs(sampled_words - 1.5 * available_words) <= 1500 + 60 + 60

    encoded_df = corpus_pipeline.encode(spark, mixed_df, "unused")
    processor = SentencePieceProcessor(model_file=model_path)
    decoded_counts = Counter(
        (row.doc_id, processor.decode(row.token_ids)) for row in encoded_df.collect()
    )
    assert decoded_counts == Counter(row[:2] for row in mixed_counts.elements())


def test_dedup_stages_leave_no_text_copies_in_checkpoint_dir(spark):
    rng = random.Random(3)
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    rows = [(doc_id, random_text(rng, "en", 30_000)) for doc_id in range(20)]
    docs_df = make_df(spark, rows)
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert stage(spark, docs_df, "unused").count() == len(rows)
    leftover_bytes = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert leftover_bytes < 0.05 * sum(len(text) for _, text in rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
