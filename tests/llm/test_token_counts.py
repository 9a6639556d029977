"""Test token counts against a reference WordPiece tokenizer."""

import random
import re
import string

import pytest
from tokenizers.models import WordPiece

from reviewmart.llm import queries
from reviewmart.llm.token_counts import count_tokens, load_wordpiece_vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

ESCAPED_PUNCTUATION = re.escape(string.punctuation)
UNKNOWN = "[unknown token]"


def expected_counts(vocabulary, rows) -> list[tuple]:
    token_ids = {token: i for i, token in enumerate([UNKNOWN, *vocabulary])}
    model = WordPiece(token_ids, unk_token=UNKNOWN, max_input_chars_per_word=10**6)
    counts = []
    for doc_id, text in rows:
        words = re.findall(
            rf"[{ESCAPED_PUNCTUATION}]|[^{ESCAPED_PUNCTUATION} \t-\r]+", text or ""
        )
        tokens = [token.value for word in words for token in model.tokenize(word)]
        counts.append((doc_id, len(words), len(tokens), tokens.count(UNKNOWN)))
    return sorted(counts)


@pytest.mark.parametrize("seed", range(4))
def test_counts_match_reference_with_incomplete_vocabularies(spark, seed):
    rng = random.Random(seed)
    vocabulary = {
        rng.choice(["", "##"]) + "".join(rng.choices("abé", k=rng.randint(1, 5)))
        for _ in range(40 * seed)
    }
    vocabulary |= {"a", "##a", "##b", "##é", ","} if seed % 2 else set()
    texts = [
        "".join(rng.choices("aaabbbéé ,", k=rng.randint(0, 40))) for _ in range(400)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *("".join(rng.choices("abé", k=300)) for _ in range(9)),
                *EDGE_CASE_TEXTS,
            ]
        )
    ] * 2
    counts_df = count_tokens(
        make_df(spark, rows).selectExpr("*", "'old' AS n_words"), vocabulary
    )
    assert collect_sorted_rows(counts_df.drop("text")) == expected_counts(
        vocabulary, rows
    )


def test_very_long_word_is_not_truncated(spark):
    counts_df = count_tokens(
        make_df(spark, [(1, "a" * 1_000_000)]), ["a", "##aaa", "##" + "a" * 50 + "b"]
    )
    assert collect_sorted_rows(counts_df, "n_tokens") == [(333_334,)]


def test_counts_match_reference_on_sample_data(spark, sample_data, sample_docs):
    expected = expected_counts(
        load_wordpiece_vocabulary(),
        [(doc["doc_id"], doc["text"]) for doc in sample_docs],
    )
    assert (
        collect_sorted_rows(queries.document_token_counts(spark, sample_data))
        == expected
    )
