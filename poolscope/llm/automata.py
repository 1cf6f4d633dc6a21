"""Infer a probabilistic automaton from example strings using ALERGIA (Carrasco and Oncina, 1994).

The algorithm builds a prefix tree from the examples and visits its states, most frequent first. Each state is
merged into an earlier one unless the Hoeffding bound shows that their next-symbol distributions differ. As a
result, a fixed prefix remains a chain of states, while a random body collapses into a loop.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# End-of-string sentinel.
_END = ""
# Approximate alphabet size, used to distribute probability mass over a state's unseen symbols.
_SYMBOLS = 96


@dataclass(frozen=True)
class Automaton:
    """Per-state transition tables mapping each symbol to (log probability, next state). State 0 is the start state."""

    moves: list[dict[str, tuple[float, int]]]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 1e-4) -> Automaton:
        """Infer an automaton. ``significance`` is the per-comparison risk of failing to merge equivalent states."""
        states = [_build_prefix_tree(sorted(examples))]
        margin = math.sqrt(math.log(2 / significance) / 2)
        while frontier := [
            (state, symbol)
            for state in states
            for symbol, child in state.next.items()
            if child not in states
        ]:
            parent, symbol = max(
                frontier, key=lambda edge: edge[0].next[edge[1]].counts.total()
            )
            state = parent.next[symbol]
            if compatible_states := [
                other for other in states if _are_compatible(other, state, margin)
            ]:
                parent.next[symbol] = max(compatible_states, key=state.fit_to)
                _merge_subtree(parent.next[symbol], state)
            else:
                states.append(state)
        return cls([state.moves(states) for state in states])

    def log_likelihood(self, text: str) -> float:
        """Return the natural log probability of ``text``, or ``-inf`` if the automaton does not accept it."""
        total, state = 0.0, 0
        for symbol in (*text, _END):
            if symbol not in self.moves[state]:
                return -math.inf
            log_prob, state = self.moves[state][symbol]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    next: dict[str, _State] = field(default_factory=dict)

    def fit_to(self, other: _State) -> float:
        """Return the log likelihood of this state's symbol counts under ``other``, with Witten-Bell smoothing."""
        n_distinct = len(other.counts)
        n_total = other.counts.total()
        return sum(
            count
            * math.log(
                (other.counts[symbol] + n_distinct / _SYMBOLS) / (n_total + n_distinct)
            )
            for symbol, count in self.counts.items()
        )

    def moves(self, states: list[_State]) -> dict[str, tuple[float, int]]:
        return {
            symbol: (
                math.log(count / self.counts.total()),
                states.index(self.next.get(symbol, self)),
            )
            for symbol, count in self.counts.items()
        }


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.next:
                state.next[symbol] = _State()
            state = state.next[symbol]
        state.counts[_END] += 1
    return root


def _are_compatible(target_root: _State, subtree: _State, margin: float) -> bool:
    """Check whether two states and their corresponding descendants agree within the Hoeffding bound."""
    stack = [(target_root, subtree)]
    while stack:
        target, source = stack.pop()
        n_target, n_source = target.counts.total(), source.counts.total()
        bound = margin * (n_target**-0.5 + n_source**-0.5)
        if bound >= 1:
            continue
        symbols = target.counts.keys() | source.counts.keys()
        if any(
            abs(target.counts[symbol] / n_target - source.counts[symbol] / n_source)
            > bound
            for symbol in symbols
        ):
            return False
        stack += [
            (target.next[symbol], child)
            for symbol, child in source.next.items()
            if symbol in target.next
        ]
    return True


def _merge_subtree(target_root: _State, subtree: _State) -> None:
    """Merge a subtree's counts and transitions into the corresponding states reachable from ``target_root``."""
    stack = [(target_root, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if symbol in target.next:
                stack.append((target.next[symbol], child))
            else:
                target.next[symbol] = child
