"""Deterministic weighted finite-state transducers and their composition. Weights are multiplicative."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """``arcs[state][symbol]`` is (next state, output symbol, weight); ``final`` maps states to final weights."""

    start: Hashable
    arcs: dict[Hashable, list[Arc]]
    final: dict[Hashable, float]

    def run(self, symbols: Iterable[int]) -> tuple[list[tuple[int, float]], float]:
        """Return the output symbol and weight of each arc traversed, and the final weight."""
        state, outputs = self.start, []
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            outputs.append((output, weight))
        return outputs, self.final[state]


def build_transducer(
    start: Hashable,
    num_symbols: int,
    transition: Callable[[Hashable, int], Arc],
    final_weight: Callable[[Hashable], float] | None = None,
) -> Transducer:
    """Build a transducer from all states reachable from ``start`` via ``transition`` on ``range(num_symbols)``."""
    arcs, stack = {}, [start]
    while stack:
        if (state := stack.pop()) not in arcs:
            arcs[state] = [transition(state, symbol) for symbol in range(num_symbols)]
            stack.extend(next_state for next_state, _, _ in arcs[state])
    return Transducer(
        start,
        arcs,
        {state: final_weight(state) if final_weight else 1.0 for state in arcs},
    )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that applies ``second`` to the output of ``first`` in a single pass."""

    def transition(states: tuple, symbol: int) -> Arc:
        next_first, intermediate_symbol, first_weight = first.arcs[states[0]][symbol]
        next_second, output, second_weight = second.arcs[states[1]][intermediate_symbol]
        return (next_first, next_second), output, first_weight * second_weight

    def final_weight(states: tuple) -> float:
        return first.final[states[0]] * second.final[states[1]]

    return build_transducer(
        (first.start, second.start),
        len(first.arcs[first.start]),
        transition,
        final_weight,
    )
