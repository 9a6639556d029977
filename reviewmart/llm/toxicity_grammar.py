"""A weighted grammar for detecting abusive clauses, composed of five transducers over word classes.

The insult and threat transducers each optionally tag a word as an attack. The target transducer accepts only
paths with exactly one attack tag, and penalises attacks that have no target. The last two penalise attacks that
are negated, and attacks that are quoted or reported. Costs are negative log probabilities, so the shortest path
is the most abusive interpretation of a clause.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from enum import IntEnum, auto
from functools import reduce

from reviewmart.llm.transducers import Arc, Transducer


class Tag(IntEnum):
    """Input word classes, followed by the two attack tags that the grammar emits."""

    WORD = auto()
    ABUSE = auto()
    VIOLENCE = auto()
    INTENT = auto()
    PERSON = auto()
    NEGATOR = auto()
    REPORTER = auto()
    QUOTE = auto()
    PAUSE = auto()
    INSULT = auto()
    THREAT = auto()


ATTACK_TAGS = (Tag.INSULT, Tag.THREAT)

# English cue words for each class. Additional abusive terms, in any language, are learned from labelled documents.
ENGLISH_CUES = {
    Tag.ABUSE: "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk moron morons scumbag stupid",
    Tag.VIOLENCE: "choke hurt kill murder punch shoot slaughter stab strangle torture",
    Tag.INTENT: "going gonna i'll shall should wanna want we'll will",
    Tag.PERSON: "he he's her him she she's them they they're ya you you're your yours yourself yourselves",
    Tag.NEGATOR: "ain't aren't didn't doesn't don't isn't never nobody nor not wasn't weren't won't wouldn't",
    Tag.REPORTER: "alleged called calls claimed claims quoted reported said says shouted told wrote yelled",
    Tag.QUOTE: '" “ ” „ « »',
    Tag.PAUSE: ", but however",
}


@dataclass(frozen=True)
class Grammar:
    """Grammar configuration: cue words per class, cue scope in words, and the score multiplier for each context."""

    cues: Mapping[Tag, str] = field(default_factory=ENGLISH_CUES.copy)
    reach: int = 4
    insult: float = 0.98
    threat: float = 0.95
    unaimed_insult: float = 0.8
    unaimed_threat: float = 0.1
    negated: float = 0.1
    reported: float = 0.3

    def compile(self) -> Transducer:
        """Compose the five stages into a single transducer."""
        stages = [
            Transducer(Tag, None, self._insults),
            Transducer(Tag, 0, self._threats),
            Transducer(Tag, (None, 0), self._targets, self._ending),
            Transducer(Tag, 0, self._negations),
            Transducer(Tag, (False, False), self._reported_speech),
        ]
        return reduce(Transducer.compose, stages)

    def _insults(self, state: None, tag: Tag) -> Iterator[Arc]:
        yield Arc(tag, state)
        if tag == Tag.ABUSE:
            yield Arc(Tag.INSULT, state, -math.log(self.insult))

    def _threats(self, intent_scope: int, tag: Tag) -> Iterator[Arc]:
        """Optionally tag a violent word in the scope of an intent cue as a threat. The state is the remaining scope."""
        yield Arc(tag, self._reach_after(intent_scope, tag, Tag.INTENT))
        if tag == Tag.VIOLENCE and intent_scope:
            yield Arc(Tag.THREAT, 0, -math.log(self.threat))

    def _targets(self, state: tuple[Tag | None, int], tag: Tag) -> Iterator[Arc]:
        """Match a single attack and its target: a person before an insult, or after an insult or threat.

        The state's tag is ``None`` before the attack, the attack tag until a target is found, and then ``PERSON``.
        """
        matched_tag, scope = state
        if tag in ATTACK_TAGS:
            if matched_tag is None:
                yield Arc(
                    tag,
                    (
                        (Tag.PERSON, 0)
                        if scope and tag == Tag.INSULT
                        else (tag, self.reach)
                    ),
                )
        elif matched_tag is None:
            yield Arc(tag, (None, self._reach_after(scope, tag, Tag.PERSON)))
        else:
            yield Arc(
                tag,
                (
                    (Tag.PERSON, 0)
                    if scope and tag == Tag.PERSON
                    else (matched_tag, max(scope - 1, 0))
                ),
            )

    def _ending(self, state: tuple[Tag | None, int]) -> float:
        factors = {
            Tag.PERSON: 1,
            Tag.INSULT: self.unaimed_insult,
            Tag.THREAT: self.unaimed_threat,
        }
        return math.inf if state[0] is None else -math.log(factors[state[0]])

    def _negations(self, negation_scope: int, tag: Tag) -> Iterator[Arc]:
        cost = -math.log(self.negated) if negation_scope and tag in ATTACK_TAGS else 0.0
        yield Arc(tag, self._reach_after(negation_scope, tag, Tag.NEGATOR), cost)

    def _reported_speech(self, state: tuple[bool, bool], tag: Tag) -> Iterator[Arc]:
        """Penalise attacks inside quotation marks, or between a reporting verb and the next pause."""
        is_quoted, is_reported = state
        cost = (
            -math.log(self.reported)
            if (is_quoted or is_reported) and tag in ATTACK_TAGS
            else 0.0
        )
        still_reported = tag == Tag.REPORTER or (
            is_reported and tag not in (Tag.PAUSE, Tag.QUOTE)
        )
        yield Arc(tag, (is_quoted != (tag == Tag.QUOTE), still_reported), cost)

    def _reach_after(self, scope: int, tag: Tag, cue: Tag) -> int:
        if tag == cue:
            return self.reach
        return 0 if tag == Tag.PAUSE else max(scope - 1, 0)
