"""Toxicity scoring with a weighted finite-state grammar over clauses.

"You idiot" scores high, while "you are not an idiot" and "he called me an idiot" score low. See
:mod:`reviewmart.llm.toxicity_grammar` for how clauses are parsed, and :mod:`reviewmart.llm.toxic_terms` for
learning additional abusive terms from labelled documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from reviewmart.llm.tasks import with_computed_columns
from reviewmart.llm.toxic_terms import SUFFIX_WILDCARD, WORD, matching_terms
from reviewmart.llm.toxicity_grammar import ATTACK_TAGS, Grammar, Tag

_QUOTE_MARKS, _STOPS = '"“”„«»', ".!?;"
_TOKEN = regex.compile(rf"{WORD}|[,{_QUOTE_MARKS}]")
_CLAUSE_AHEAD, _CLAUSE_BEHIND = (
    regex.compile(rf"{direction}[^{_STOPS}\n]*") for direction in ("", "(?r)")
)
_QUOTATION = regex.compile(
    rf"[{_QUOTE_MARKS}](?:([^{_QUOTE_MARKS}\n]*+)[{_QUOTE_MARKS}])?"
)
_REOPEN_QUOTE_TABLE = str.maketrans({stop: f'{stop}"' for stop in _STOPS})
_SCHEMA = "score double, attacks array<struct<score double, kind string, word string, context string>>"
_CONTEXT_TOKENS = 8


class Attack(NamedTuple):
    """An insult or threat, with its trigger word and the surrounding context from its clause."""

    score: float
    kind: str
    word: str
    context: str


def score_toxicity(
    docs: DataFrame,
    terms: Mapping[str, float] | None = None,
    grammar: Grammar | None = None,
) -> DataFrame:
    """Add the ``attacks`` that the grammar finds in each full ``text``, and a ``score`` from 0 to 1.

    Attacks are deduplicated by word, keeping the highest-scoring occurrence. The text's score is the probability
    that at least one attack is genuine (noisy-OR). Texts that are null, empty or contain no attacks score 0.
    Duplicate rows get the same score. No shuffle is required.

    :param terms: additional abusive terms, each mapped to its score when used without a target.
    """
    scorer = docs.sparkSession.sparkContext.broadcast(
        ClauseScorer(terms or {}, grammar or Grammar())
    )

    def score_batch(texts: pa.Array) -> tuple[list, list]:
        attacks_per_text = list(scorer.value.attacks(texts.fill_null("").to_pylist()))
        return [
            1.0 - math.prod(1 - attack.score for attack in attacks)
            for attacks in attacks_per_text
        ], attacks_per_text

    return with_computed_columns(docs, make_valid_utf8("text"), score_batch, _SCHEMA)


class ClauseScorer:
    """Scores clauses with a compiled grammar. Clauses with no abusive or violent word cannot match and are skipped."""

    def __init__(self, terms: Mapping[str, float], grammar: Grammar):
        self._transducer = grammar.compile()
        self._readings = defaultdict(dict)
        for term, probability in terms.items():
            self._readings[term][Tag.ABUSE] = max(
                math.log(grammar.insult * grammar.unaimed_insult / probability), 0.0
            )
        for tag, words in grammar.cues.items():
            for word in words.split():
                self._readings[word][tag] = 0.0
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, tag_costs in self._readings.items():
            if Tag.ABUSE in tag_costs or Tag.VIOLENCE in tag_costs:
                self._triggers.add_word(term.removesuffix(SUFFIX_WILDCARD))
        self._triggers.make_automaton()

    def attacks(self, texts: list[str]) -> Iterator[list[Attack]]:
        """For each text, yield the highest-scoring attack per word, sorted by descending score."""
        get_tag_costs = cache(self._read)
        for text in texts:
            best_by_word: dict[str, Attack] = {}
            normalized = _reopen_quotes_per_clause(text.lower().replace("’", "'"))
            for clause in dict.fromkeys(self._suspect_clauses(normalized)):
                tokens = _TOKEN.findall(clause)
                for (idx, tag), cost in self._transducer.least_costs(
                    list(map(get_tag_costs, tokens)), ATTACK_TAGS
                ).items():
                    context = " ".join(
                        tokens[
                            max(idx - _CONTEXT_TOKENS, 0) : idx + _CONTEXT_TOKENS + 1
                        ]
                    )
                    attack = Attack(
                        math.exp(-cost), tag.name.lower(), tokens[idx], context
                    )
                    best_by_word[attack.word] = max(
                        attack, best_by_word.get(attack.word, attack)
                    )
            yield sorted(best_by_word.values(), reverse=True)

    def _suspect_clauses(self, text: str) -> Iterator[str]:
        clause_end = 0
        for last_idx, length in (
            self._triggers.iter(text) if len(self._triggers) else ()
        ):
            start = last_idx + 1 - length
            if start >= clause_end and not text[start - 1 : start].isalnum():
                clause_end = _CLAUSE_AHEAD.match(text, start).end()
                yield text[_CLAUSE_BEHIND.match(text, 0, start).start() : clause_end]

    def _read(self, token: str) -> dict[Tag, float]:
        """Return a token's candidate tags and their costs. The most specific matching term sets each tag's cost."""
        tag_costs = {}
        for term in matching_terms(token):
            tag_costs.update(self._readings.get(term, ()))
        # Let an ambiguous token also parse as a plain word; otherwise it would lower other attack scores in its clause.
        return tag_costs if 0.0 in tag_costs.values() else tag_costs | {Tag.WORD: 0.0}


def _reopen_quotes_per_clause(text: str) -> str:
    """Repeat the opening quote mark in each clause of a quotation, since clauses are parsed independently.

    Quote marks that are unmatched within their line are replaced with a space.
    """
    return _QUOTATION.sub(
        lambda match: (
            f'"{match[1].translate(_REOPEN_QUOTE_TABLE)}"' if match[1] else " "
        ),
        text,
    )
