"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed over paths (Mohri, Pereira and Riley, 2002).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

State = Hashable


class Arc(NamedTuple):
    """A transition with a target state, an output symbol and a weight."""

    target: State
    output: str
    weight: float = 1.0


class Transducer(NamedTuple):
    """A transducer defined by its start state, transition function and final-weight function."""

    start: State
    arcs: Callable[[State, str], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0

    def passing(self, passthrough_symbol: str) -> Transducer:
        """Return a copy that emits ``passthrough_symbol`` unchanged and stays in the same state."""

        def arcs(state: State, symbol: str) -> Iterable[Arc]:
            return (
                [Arc(state, symbol)]
                if symbol == passthrough_symbol
                else self.arcs(state, symbol)
            )

        return self._replace(arcs=arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, using the output of ``first`` as the input of ``second``."""

    def arcs(state: tuple[State, State], symbol: str) -> Iterator[Arc]:
        for arc1 in first.arcs(state[0], symbol):
            for arc2 in second.arcs(state[1], arc1.output):
                yield Arc(
                    (arc1.target, arc2.target), arc2.output, arc1.weight * arc2.weight
                )

    def final(state: tuple[State, State]) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), arcs, final)


class Scorer:
    """Precomputed transition tables of a transducer's reachable states, for scoring many inputs."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[str]):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs = []
        for state in states:
            self._arcs.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for arc in transducer.arcs(state, symbol):
                    if state_ids.setdefault(arc.target, len(states)) == len(states):
                        states.append(arc.target)
                    self._arcs[-1][symbol].append((state_ids[arc.target], arc.weight))
        self._finals = [transducer.final(state) for state in states]

    def weigh(self, symbols: Iterable[str]) -> float:
        """Return the total weight of all paths that consume ``symbols`` (forward algorithm)."""
        state_weights = {0: 1.0}
        for symbol in symbols:
            previous_weights, state_weights = state_weights, defaultdict(float)
            for state, weight in previous_weights.items():
                for target, arc_weight in self._arcs[state][symbol]:
                    state_weights[target] += weight * arc_weight
        return sum(
            weight * self._finals[state] for state, weight in state_weights.items()
        )
