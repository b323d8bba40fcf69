"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are probabilities, multiplied along a path and maximised across paths. See Mohri, Pereira and Riley,
"Weighted Finite-State Transducers in Speech Recognition" (2002).
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass

State = Hashable
# (next state, output symbol, weight)
Arc = tuple[State, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer with states numbered from 0, the start state. Each has arcs by input symbol and a final weight."""

    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    @classmethod
    def of(
        cls,
        start: State,
        alphabet: Iterable[str],
        transition: Callable[[State, str], Iterable[Arc]],
        final_weight: Callable[[State], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def register_state(state: State) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        for state in states:
            arcs.append(
                {
                    symbol: [
                        (register_state(target), *rest)
                        for target, *rest in transition(state, symbol)
                    ]
                    for symbol in alphabet
                }
            )
        return cls(arcs, [final_weight(state) for state in states])

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, using this one's output as the input to ``other``."""

        def compose_arcs(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for left_state, intermediate, left_weight in self.arcs[pair[0]][symbol]:
                for right_state, output, right_weight in other.arcs[pair[1]].get(
                    intermediate, ()
                ):
                    yield (left_state, right_state), output, left_weight * right_weight

        return Transducer.of(
            (0, 0),
            self.arcs[0],
            compose_arcs,
            lambda pair: self.finals[pair[0]] * other.finals[pair[1]],
        )

    def best_weight(self, lattice: Iterable[Mapping[str, float]]) -> float:
        """Return the Viterbi path weight, given weighted symbols for each position, or 0 if no path is accepted."""
        state_weights = {0: 1.0}
        for symbol_weights in lattice:
            next_weights: dict[int, float] = {}
            for state, path_weight in state_weights.items():
                for symbol, likelihood in symbol_weights.items():
                    for target, _, weight in self.arcs[state][symbol]:
                        next_weights[target] = max(
                            next_weights.get(target, 0.0),
                            path_weight * likelihood * weight,
                        )
            state_weights = next_weights
        return max(
            (weight * self.finals[state] for state, weight in state_weights.items()),
            default=0.0,
        )
