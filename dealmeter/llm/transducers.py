"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as per-state arcs (by input symbol) and final weights.

    State 0 is the start state.
    """

    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    @classmethod
    def build(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        get_arcs: Callable[[Hashable, str], Iterable[Arc]],
        get_final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start`` via ``get_arcs``."""
        states = [start]
        state_ids = {start: 0}
        transitions = []
        for state in states:
            state_arcs = {symbol: [] for symbol in alphabet}
            for symbol in alphabet:
                for output, weight, next_state in get_arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    state_arcs[symbol].append((output, weight, state_ids[next_state]))
            transitions.append(state_arcs)
        return cls(transitions, [float(get_final_weight(state)) for state in states])

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which takes this transducer's output as its input."""

        def get_arcs(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, weight, next_state in self.arcs[pair[0]][symbol]:
                for output, other_weight, other_next_state in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (next_state, other_next_state)

        def get_final_weight(pair: tuple[int, int]) -> float:
            return self.finals[pair[0]] * other.finals[pair[1]]

        return self.build(list(self.arcs[0]), (0, 0), get_arcs, get_final_weight)

    def weigh(self, symbols: Iterable[str]) -> float:
        """Return the total weight of all paths that consume ``symbols``."""
        state_weights = {0: 1.0}
        for symbol in symbols:
            next_weights = defaultdict(float)
            for state, weight in state_weights.items():
                for _, arc_weight, next_state in self.arcs[state][symbol]:
                    next_weights[next_state] += weight * arc_weight
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
