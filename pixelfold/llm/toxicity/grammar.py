"""Five small weighted finite-state transducers, composed to score a clause in a single pass (Mohri, 1997).

Each transducer consumes the output of the previous one, and their arc weights multiply. A clause's strength is the
weighted sum of the insults and threats in the final output, times the weight of the end-of-clause arc.
"""

from __future__ import annotations

import functools
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple


class Symbol(IntEnum):
    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    THREAT = 3
    INTENT = 4
    INTENSIFIER = 5
    TARGET = 6
    SELF = 7
    NEGATION = 8
    REPORT = 9
    QUOTE = 10
    PAUSE = 11
    END = 12


class Rule(NamedTuple):
    """A transition from ``state`` to ``next_state`` on any of ``symbols``. Emits ``output``, by default the input."""

    state: str
    symbols: Iterable[Symbol]
    next_state: str
    output: Symbol | None = None
    weight: float = 1.0


class Arc(NamedTuple):
    next_state: Hashable
    output: Symbol
    weight: float


@dataclass(frozen=True)
class Transducer:
    """A deterministic, complete transducer: every state has one arc per symbol, indexed by symbol value."""

    start: Hashable
    arcs: Mapping[Hashable, list[Arc]]

    @classmethod
    def of(cls, *rules: Rule) -> Transducer:
        """Build a transducer starting in the first rule's state. First match wins; unmatched symbols pass through."""

        def make_arc(state: str, symbol: Symbol) -> Arc:
            rule = next(
                (r for r in rules if r.state == state and symbol in r.symbols),
                Rule(state, (), state),
            )
            return Arc(
                rule.next_state,
                symbol if rule.output is None else rule.output,
                rule.weight,
            )

        return cls(
            rules[0].state,
            {
                rule.state: [make_arc(rule.state, symbol) for symbol in Symbol]
                for rule in rules
            },
        )

    def then(self, other: Transducer) -> Transducer:
        """Compose this transducer with ``other``, keeping only reachable state pairs."""
        arcs, pending = {}, [(self.start, other.start)]
        while pending:
            if (pair := pending.pop()) not in arcs:
                arc_pairs = (
                    (first, other.arcs[pair[1]][first.output])
                    for first in self.arcs[pair[0]]
                )
                arcs[pair] = [
                    Arc((a.next_state, b.next_state), b.output, a.weight * b.weight)
                    for a, b in arc_pairs
                ]
                pending += [arc.next_state for arc in arcs[pair]]
        return Transducer((self.start, other.start), arcs)

    def strength(self, symbols: Iterable[int], weights: Iterable[float]) -> float:
        """Return the strength of one clause, passed without its end symbol. ``weights`` are its lexicon weights."""
        state, total = self.start, 0.0
        for symbol, word_weight in zip(symbols, weights):
            state, output, arc_weight = self.arcs[state][symbol]
            if output in HOSTILE:
                total += word_weight * arc_weight
        return total * self.arcs[state][Symbol.END].weight


ANY = tuple(Symbol)
HOSTILE = (Symbol.INSULT, Symbol.THREAT)
# A clause with none of these symbols has zero strength and can be skipped.
TRIGGERS = (Symbol.INSULT, Symbol.VIOLENCE)


def _scope_rules(
    name: str,
    opener: Symbol,
    n_words: int,
    effect: Rule,
    closers: Iterable[Symbol] = (),
) -> list[Rule]:
    """Build rules that apply ``effect`` within ``n_words`` after ``opener``. A pause or closer ends the scope early."""
    states = [f"{name} {index}" for index in range(n_words)]
    rules = [Rule("idle", [opener], states[0])]
    for state, next_state in zip(states, [*states[1:], "idle"]):
        rules += [
            Rule(state, [opener], states[0]),
            effect._replace(state=state, next_state=effect.next_state or state),
            Rule(state, [Symbol.PAUSE, *closers], "idle"),
            Rule(state, ANY, next_state),
        ]
    return rules


# Negation cancels a trigger: "You are not an idiot" and "I will never hurt you" are harmless.
NEGATION = Transducer.of(
    *_scope_rules(
        "negated",
        Symbol.NEGATION,
        3,
        Rule("", TRIGGERS, "", Symbol.OTHER),
        closers=[Symbol.TARGET],
    )
)

# Violence with stated intent and a target is a threat. With only a target ("kill yourself"), it gets a lower weight.
THREAT = Transducer.of(
    Rule("idle", [Symbol.VIOLENCE], "violent"),
    *_scope_rules(
        "announced", Symbol.INTENT, 4, Rule("", [Symbol.VIOLENCE], "announced violence")
    ),
    Rule("announced violence", [Symbol.TARGET], "idle", Symbol.THREAT, 2.0),
    Rule("announced violence", ANY, "idle"),
    Rule("violent", [Symbol.TARGET], "idle", Symbol.THREAT),
    Rule("violent", ANY, "idle"),
)

# Upweight intensified insults ("utter moron") and downweight self-directed ones ("I am an idiot").
INSULT = Transducer.of(
    *_scope_rules(
        "stressed", Symbol.INTENSIFIER, 2, Rule("", [Symbol.INSULT], "", weight=1.5)
    ),
    *_scope_rules(
        "own",
        Symbol.SELF,
        4,
        Rule("", [Symbol.INSULT], "", weight=0.2),
        closers=[Symbol.TARGET],
    ),
)

# Downweight text in quotes or after a verb such as "said": it reports hostility rather than expressing it.
REPORTED_SPEECH = Transducer.of(
    Rule("direct", [Symbol.QUOTE], "quoted"),
    Rule("direct", [Symbol.REPORT], "reported"),
    Rule("quoted", [Symbol.QUOTE], "direct"),
    Rule("quoted", HOSTILE, "quoted", weight=0.15),
    Rule("reported", HOSTILE, "reported", weight=0.15),
)

# Double the weight of a clause that targets someone. A threat always has a target.
TARGET = Transducer.of(
    Rule("nobody", [Symbol.TARGET, Symbol.THREAT], "somebody"),
    Rule("somebody", [Symbol.END], "nobody", weight=2.0),
)


@functools.cache
def clause_machine() -> Transducer:
    return functools.reduce(
        Transducer.then, [NEGATION, THREAT, INSULT, REPORTED_SPEECH, TARGET]
    )
