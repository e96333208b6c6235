"""Deterministic weighted finite-state transducers that emit one symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition weighted by the product of `factors`, named so they can be fitted later."""

    state: Hashable
    output: Hashable
    factors: tuple[str, ...] = ()


class Transducer:
    """A transition table built by evaluating `rule(state, symbol)` for every reachable state."""

    def __init__(
        self, start: Hashable, alphabet: Iterable[Hashable], rule: Callable[..., Arc]
    ):
        self.start, self.alphabet = start, tuple(alphabet)
        self.arcs: dict[Hashable, dict[Hashable, Arc]] = {}
        stack = [start]
        while stack:
            state = stack.pop()
            if state not in self.arcs:
                self.arcs[state] = {
                    symbol: rule(state, symbol) for symbol in self.alphabet
                }
                stack += (arc.state for arc in self.arcs[state].values())

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output into `other`, multiplying weights."""

        def compose_arcs(states: tuple, symbol: Hashable) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state),
                second.output,
                first.factors + second.factors,
            )

        return Transducer((self.start, other.start), self.alphabet, compose_arcs)

    def run(self, symbols: Iterable[Hashable]) -> Iterator[Arc]:
        state = self.start
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
