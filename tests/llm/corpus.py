"""Helpers for building small corpora. All texts here, and in the tests that use them, are synthetic."""

import random

import pyarrow as pa

DOCS_SCHEMA = "doc_id long, text string"

# Texts that tend to expose tokenization and byte offset bugs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "  two  spaces  ",
    "line\r\nends\n\n",
    "no break spaces",
    "nul\0byte",
    "ÀÉÎ İstanbul ΣΟΦΟΣ straße",
    "很好玩的游戏 ゲーム 게임",
    "\U0001f3ae\U0001f9ff\U000e0041 é",
    "12345 67,890.00 #$%&",
]


def make_df(spark, rows, schema: str = DOCS_SCHEMA, num_partitions: int = 3):
    """Create a DataFrame from rows with the given number of partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), num_partitions), schema
    )


def make_arrow_docs(rows) -> pa.Table:
    """Build an Arrow table from (doc_id, text) pairs for writing to a file."""
    return pa.table(
        [list(column) for column in zip(*rows)],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample ``count`` words with replacement from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1), 10**6
        )
    return edited
