"""Small weighted finite-state transducers over the tropical (min-plus) semiring.

Costs are summed along a path and minimised across paths. Every arc consumes one symbol and emits one, so
composition needs no epsilon filter.
"""

import math
from collections.abc import (
    Callable,
    Container,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on an input symbol: its output symbol, target state and cost."""

    output: Hashable
    target: Hashable
    cost: float = 0.0


class Transducer:
    """A transition table over all states reachable from ``start``, numbered from 0.

    :param get_arcs: returns the outgoing arcs for a state and an input symbol.
    :param get_final_cost: returns the cost of ending in a state; infinite for non-accepting states.
    """

    def __init__(
        self,
        alphabet: Iterable[Hashable],
        start: Hashable,
        get_arcs: Callable[[Hashable, Hashable], Iterable[Arc]],
        get_final_cost: Callable[[Hashable], float] = lambda state: 0.0,
    ):
        self._alphabet = tuple(alphabet)
        self._arcs: list[dict[Hashable, list[Arc]]] = []
        states, state_ids = [start], {start: 0}

        def encode(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return Arc(arc.output, state_ids[arc.target], arc.cost)

        for state in states:
            self._arcs.append(
                {
                    symbol: [encode(arc) for arc in get_arcs(state, symbol)]
                    for symbol in self._alphabet
                }
            )
        self._final = [get_final_cost(state) for state in states]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def get_arcs(pair: tuple[int, int], symbol: Hashable) -> Iterator[Arc]:
            for first in self._arcs[pair[0]][symbol]:
                for second in other._arcs[pair[1]][first.output]:
                    yield Arc(
                        second.output,
                        (first.target, second.target),
                        first.cost + second.cost,
                    )

        return Transducer(
            self._alphabet,
            (0, 0),
            get_arcs,
            lambda pair: self._final[pair[0]] + other._final[pair[1]],
        )

    def least_costs(
        self, lattice: Sequence[Mapping[Hashable, float]], outputs: Container
    ) -> dict[tuple, float]:
        """Return the cost of the shortest accepting path that emits each of ``outputs`` at each position.

        The lattice holds weighted input symbols per position. A single forward-backward pass covers all positions.
        """
        forward_costs, trellis = {0: 0.0}, []
        for symbol_costs in lattice:
            prev_costs, forward_costs, transitions = forward_costs, {}, []
            for state, prefix_cost in prev_costs.items():
                for symbol, symbol_cost in symbol_costs.items():
                    for output, target, arc_cost in self._arcs[state][symbol]:
                        cost = symbol_cost + arc_cost
                        transitions.append((state, prefix_cost, output, target, cost))
                        if prefix_cost + cost < forward_costs.get(target, math.inf):
                            forward_costs[target] = prefix_cost + cost
            trellis.append(transitions)
        backward_costs = {state: self._final[state] for state in forward_costs}
        min_costs = {}
        for position in reversed(range(len(trellis))):
            next_costs, backward_costs = backward_costs, {}
            for state, prefix_cost, output, target, cost in trellis[position]:
                cost += next_costs.get(target, math.inf)
                if cost < backward_costs.get(state, math.inf):
                    backward_costs[state] = cost
                if output in outputs and prefix_cost + cost < min_costs.get(
                    (position, output), math.inf
                ):
                    min_costs[position, output] = prefix_cost + cost
        return min_costs
