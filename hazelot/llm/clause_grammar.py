"""A weighted finite-state grammar for detecting abusive clauses, composed from five small transducers.

A symbol is a set of tags. Each word or punctuation token starts with its class tag, and each transducer may
add more. The end-of-clause symbol is tagged with the features found in the clause, such as 'negated insult'
and 'target', and the transition weights are multiplied to give the odds that the clause is abusive.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

Symbol = frozenset[str]

# Token classes. An 'insult' is a term from the lexicon. A term learned from labelled data is an 'abuse',
# or a 'suspect' if it also occurs in benign examples.
CLASSES = (
    "word",
    "insult",
    "abuse",
    "suspect",
    "threat",
    "target",
    "negator",
    "report",
    "quote",
    "pause",
    "end",
)
OFFENCES = frozenset({"insult", "abuse", "suspect", "threat"})

_BASE_ODDS = 0.004
_REPORTED_FACTOR = 5.0
_NEGATION_WORDS = 3


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. ``step`` maps (state, symbol) to (next state, output symbol, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def step(state: tuple, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
            first_state, intermediate, first_weight = self.step(state[0], symbol)
            second_state, output, second_weight = other.step(state[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)


def build_negation_transducer() -> Transducer:
    """Build a transducer that tags offences within a few words after a negator, up to a comma or clause end."""

    def step(words_left: int, symbol: Symbol) -> tuple[int, Symbol, float]:
        if "negator" in symbol:
            return _NEGATION_WORDS, symbol, 1.0
        if symbol & {"pause", "end"} or not words_left:
            return 0, symbol, 1.0
        return (
            words_left - 1,
            symbol | {"negated"} if symbol & OFFENCES else symbol,
            1.0,
        )

    return Transducer(0, step)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that tags offences inside quotes or after a reporting verb in the same clause."""

    def step(
        state: tuple[bool, bool], symbol: Symbol
    ) -> tuple[tuple[bool, bool], Symbol, float]:
        quoted = state[0] != ("quote" in symbol)
        reported = (state[1] or "report" in symbol) and "end" not in symbol
        return (
            (quoted, reported),
            (
                symbol | {"reported"}
                if (quoted or reported) and symbol & OFFENCES
                else symbol
            ),
            1.0,
        )

    return Transducer((False, False), step)


def build_offence_transducer(factors: Mapping[str, float]) -> Transducer:
    """Build a transducer that tags and weights a clause's end by its most severe offence among ``factors``."""

    def step(most_severe: tuple, symbol: Symbol) -> tuple[tuple, Symbol, float]:
        if "end" in symbol and most_severe:
            return (), symbol | {most_severe[1]}, most_severe[0]
        for offence in symbol & factors.keys():
            if "negated" in symbol:
                most_severe = max(most_severe, (1.0, f"negated {offence}"))
            elif "reported" in symbol:
                most_severe = max(
                    most_severe, (_REPORTED_FACTOR, f"reported {offence}")
                )
            else:
                most_severe = max(most_severe, (factors[offence], f"plain {offence}"))
        return most_severe, symbol, 1.0

    return Transducer((), step)


def target(factors: Mapping[str, float]) -> Transducer:
    """Build a transducer that weights the end of a clause containing both a target and a tag in ``factors``."""

    def step(has_target: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
        if "end" not in symbol:
            return has_target or "target" in symbol, symbol, 1.0
        if has_target and (matched_tags := symbol & factors.keys()):
            return False, symbol | {"target"}, max(factors[tag] for tag in matched_tags)
        return False, symbol, 1.0

    return Transducer(False, step)


class ClauseGrammar:
    """The composed transducers, compiled into a transition table over their reachable states.

    ``patterns`` lists the clause types that the grammar distinguishes, and ``odds`` holds their weights.
    Pattern 0 is the benign clause.
    """

    def __init__(self) -> None:
        insults = build_offence_transducer(
            {"suspect": 100.0, "insult": 150.0, "abuse": 750.0}
        )
        threats = build_offence_transducer({"threat": 10.0})
        targets = target(
            {
                "plain suspect": 12.0,
                "plain insult": 12.0,
                "plain abuse": 12.0,
                "plain threat": 100.0,
            }
        )
        composed = reduce(
            Transducer.then,
            (
                build_negation_transducer(),
                build_reported_speech_transducer(),
                insults,
                threats,
                targets,
            ),
        )

        self.patterns: list[Symbol] = [frozenset()]
        self.odds = [_BASE_ODDS]
        self._arcs: list[dict[str, tuple[int, int]]] = []
        states = [composed.start]
        state_ids = {composed.start: 0}
        for state in states:
            self._arcs.append({})
            for token_class in CLASSES:
                next_state, output, weight = composed.step(
                    state, frozenset({token_class})
                )
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                pattern = output - {"end"} if token_class == "end" else frozenset()
                if pattern not in self.patterns:
                    self.patterns.append(pattern)
                    self.odds.append(_BASE_ODDS * weight)
                self._arcs[-1][token_class] = state_ids[
                    next_state
                ], self.patterns.index(pattern)

    def matches(self, token_classes: Iterable[str]) -> Iterator[int]:
        """Yield the pattern index of each offensive clause in a line, given the line's token classes."""
        state = 0
        for token_class in (*token_classes, "end"):
            state, pattern_index = self._arcs[state][token_class]
            if pattern_index:
                yield pattern_index
