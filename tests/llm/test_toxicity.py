"""Test the toxicity grammar and toxic term learning. All abusive sentences are synthetic."""

import math
import random
from itertools import product

import pytest

from reviewmart.llm import queries
from reviewmart.llm.toxic_terms import learn_terms, matching_terms
from reviewmart.llm.toxicity import ClauseScorer, score_toxicity
from reviewmart.llm.toxicity_grammar import Grammar
from reviewmart.llm.transducers import Arc, Transducer
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_words

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def attacks():
    scorer = ClauseScorer({}, Grammar())
    return lambda text: next(scorer.attacks([text]))


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ("You are an IDIOT.", "insult"),
        ("what a moron", "insult"),
        ("I will kill you", "threat"),
        ("I’ll hurt her tomorrow", "threat"),
        ("It is not over, you idiot", "insult"),
        ('He said "hello" to that idiot', "insult"),
        ("She said nothing. You idiot!", "insult"),
        ("You are not a moron but an imbecile", "insult"),
        ('The sign reads "Keep out." You idiot', "insult"),
        ('It is a 24" screen you moron', "insult"),
        ('A 24" screen\nYou moron\nA 27" screen', "insult"),
    ],
)
def test_detects_insults_and_threats(attacks, text, kind):
    assert [attack.kind for attack in attacks(text) if attack.score >= 0.5] == [kind]


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot",
        "I will never hurt you",
        "He called me an idiot",
        'The word "moron" is rude',
        'The letter began: "Go away. You idiot! I will hurt you."',
        "„Go. You idiot.“ and «Go. You moron.»",
        "This will kill the process",
        "Smoking can kill you",
        "An idiotypic antibody is no oxymoron",
    ],
)
def test_ignores_negation_reported_speech_and_benign_usage(attacks, text):
    assert all(attack.score < 0.5 for attack in attacks(text))


def test_target_before_or_after_insult_increases_score(attacks):
    before, after, no_target = (
        attacks(text)[0].score
        for text in ("you idiot", "idiot that you are", "the idiot")
    )
    assert before == after > no_target


def test_distinct_low_confidence_terms_increase_combined_score(spark):
    rows = enumerate(
        [
            "a grumko",
            "a grumko and a grumko",
            "a grumko and a grumka",
            "you grumko idiot",
        ]
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(make_df(spark, rows), {"grumk*": 0.4}), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx([0.4, 0.4, 0.64, 0.99])


def test_composition_and_shortest_paths_match_brute_force():
    rng = random.Random(2)
    arc_tables = [
        {
            key: [
                Arc(rng.choice("ab"), rng.randrange(3), rng.random()) for _ in range(2)
            ]
            for key in product(range(3), "ab")
        }
        for _ in range(2)
    ]

    def iter_paths(table, symbols, state=0):
        if not symbols:
            yield "", [0, 1, math.inf][state]
        for output, target, cost in table[state, symbols[0]] if symbols else ():
            yield from (
                (output + tail, cost + tail_cost)
                for tail, tail_cost in iter_paths(table, symbols[1:], target)
            )

    expected = {}
    for intermediate, first_cost in iter_paths(arc_tables[0], "abbab"):
        for output, cost in iter_paths(arc_tables[1], intermediate):
            for indexed_symbol in (
                enumerate(output) if first_cost + cost < math.inf else ()
            ):
                expected[indexed_symbol] = min(
                    first_cost + cost, expected.get(indexed_symbol, math.inf)
                )
    first, second = (
        Transducer("ab", 0, lambda *key, t=t: t[key], [0, 1, math.inf].__getitem__)
        for t in arc_tables
    )
    assert first.compose(second).least_costs(
        [{symbol: 0} for symbol in "abbab"], "ab"
    ) == pytest.approx(expected)


def test_edge_cases_score_zero_and_long_text_is_not_truncated(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "calm words " * 300_000 + "you idiot"),
        (50, "you moron"),
        (50, "you moron"),
    ]
    scored_df = score_toxicity(
        make_df(spark, rows).selectExpr("*", "'old' AS score", "7 AS other")
    )
    assert scored_df.columns == ["doc_id", "text", "score", "other", "attacks"]
    expected = [
        (None, 0.98),
        *((i, 0.0) for i in range(len(EDGE_CASE_TEXTS))),
        (50, 0.98),
        (50, 0.98),
    ]
    assert [
        (i, round(score, 9))
        for i, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == expected


def test_learns_toxic_stem_but_not_cooccurring_words(spark):
    rng = random.Random(4)
    boilerplate = random_words(rng, 300, 10**6)
    clean = [(i, " ".join(random_words(rng, 30, 200))) for i in range(300)] + list(
        enumerate(EDGE_CASE_TEXTS, start=400)
    )
    toxic = [
        (i, " ".join([*random_words(rng, 30, 200), f"grumk{chr(97 + i % 26)}"]))
        for i in range(300, 340)
    ]
    toxic += [
        (i, " ".join([*boilerplate, f"grumk{chr(97 + i % 26)}"]))
        for i in range(340, 360)
    ]
    labels = (
        [(i, 0) for i, _ in clean]
        + [(i, 1) for i, _ in toxic]
        + [(300, 0), (1, None), (None, 1), (999, 1)]
    )
    terms = learn_terms(
        make_df(spark, clean + toxic), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert terms["grumk*"] > 0.9 and len(terms) <= 4
    assert (
        learn_terms(make_df(spark, clean), make_df(spark, labels[:50], LABELS_SCHEMA))
        == {}
    )


def test_learns_toxic_term_despite_long_near_duplicate_pages(spark):
    rng = random.Random(5)
    # The page and the toxic words are synthetic.
    page = ["".join(rng.choices("bcdfhjklmnpqstvxz", k=10)) for _ in range(1200)]
    assert len({term for word in page for term in matching_terms(word)}) > 5000
    clean = [(i, " ".join(random_words(rng, 30, 200))) for i in range(300)]
    toxic = [
        (i, " ".join([*random_words(rng, 30, 200), f"grumk{chr(97 + i % 26)}"]))
        for i in range(300, 320)
    ]
    toxic += [(i, " ".join([*page, str(i)])) for i in range(320, 360)]
    labels = [(i, 0) for i, _ in clean] + [(i, 1) for i, _ in toxic]
    terms = learn_terms(
        make_df(spark, clean + toxic), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert terms.get("grumk*", 0) > 0.9 and len(terms) <= 6
    assert (
        score_toxicity(make_df(spark, [(1, "you grumkoid")]), terms).first().score > 0.9
    )


def test_learned_terms_are_independent_of_candidate_batch_size(spark):
    rng = random.Random(6)
    # Synthetic words that share stems and documents, including two that always co-occur.
    toxic_words = [
        "grumka",
        "grumko",
        "grumbel",
        "gru",
        "zo",
        "жмырка",
        "жмырко",
        "snarv blorf",
    ]
    clean = [
        (
            i,
            " ".join(
                [*random_words(rng, 20, 50), *rng.sample(toxic_words, i % 40 == 0)]
            ),
        )
        for i in range(200)
    ]
    toxic = [
        (i, " ".join([*random_words(rng, 20, 50), *rng.sample(toxic_words, 2)]))
        for i in range(200, 240)
    ]
    docs_df = make_df(spark, clean + toxic)
    labels_df = make_df(
        spark, [(i, 0) for i, _ in clean] + [(i, 1) for i, _ in toxic], LABELS_SCHEMA
    )
    single_batch_terms = list(learn_terms(docs_df, labels_df).items())
    assert len(single_batch_terms) > 3
    for batch_size in (1, 3):
        assert (
            list(learn_terms(docs_df, labels_df, most_terms=batch_size).items())
            == single_batch_terms
        )
    assert learn_terms(docs_df, labels_df, least_precision=1.0) == {}


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_data):
    labels_df = queries.read_table(spark, sample_data, "labels")
    held_out_df = queries.toxicity_scores(spark, sample_data).filter("held_out")
    results = collect_sorted_rows(
        held_out_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    toxic, clean = (
        [predicted for label, predicted in results if label == target_label]
        for target_label in (1, 0)
    )
    assert sum(toxic) >= 0.8 * len(toxic) > 0 and sum(clean) <= 0.02 * len(clean)
