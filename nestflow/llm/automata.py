"""Probabilistic automata inferred from example strings by merging prefix-tree states.

The examples form a prefix tree whose states count how often each symbol follows and how often a
string ends.  States are merged when a Hoeffding test finds no significant difference between those
frequencies, there and in all states below.  What is left is a small automaton that gives every
string, seen or not, a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import log, sqrt

import numpy as np


class _State:
    __slots__ = ("count", "ends", "next")

    def __init__(self) -> None:
        self.count = 0
        self.ends = 0
        self.next: dict[int, list] = {}  # symbol -> [times taken, state]


def _prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        state.count += 1
        for symbol in example:
            step = state.next.setdefault(symbol, [0, None])
            step[0] += 1
            step[1] = step[1] or _State()
            state = step[1]
            state.count += 1
        state.ends += 1
    return root


def _differ(k1: int, n1: int, k2: int, n2: int, width: float) -> bool:
    return abs(k1 / n1 - k2 / n2) > width * (1 / sqrt(n1) + 1 / sqrt(n2))


def _compatible(a: _State, b: _State, width: float) -> bool:
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        if _differ(a.ends, a.count, b.ends, b.count, width):
            return False
        for symbol in a.next.keys() | b.next.keys():
            x, y = a.next.get(symbol), b.next.get(symbol)
            if _differ(x[0] if x else 0, a.count, y[0] if y else 0, b.count, width):
                return False
            if x and y and x[1] is not y[1]:
                stack.append((x[1], y[1]))
    return True


def _fold(into: _State, tree: _State) -> None:
    """Add the counts of a subtree to the automaton below ``into``."""
    stack = [(into, tree)]
    while stack:
        into, tree = stack.pop()
        into.count += tree.count
        into.ends += tree.ends
        for symbol, (times, state) in tree.next.items():
            if symbol in into.next:
                into.next[symbol][0] += times
                stack.append((into.next[symbol][1], state))
            else:
                into.next[symbol] = [times, state]


class Automaton:
    """Transition and log-probability tables over the 256 byte values."""

    def __init__(self, states: Sequence[_State]) -> None:
        number = {id(s): i for i, s in enumerate(states)}
        self.next = np.zeros((len(states), 256), np.int32)
        self.step = np.zeros((len(states), 256))
        self.end = np.zeros(len(states))
        for i, state in enumerate(states):
            total = state.count + 1.0  # one more for everything not seen from here
            self.step[i] = log(1 / 257 / total)
            self.end[i] = log((state.ends + 1 / 257) / total)
            for symbol, (times, target) in state.next.items():
                self.next[i, symbol] = number[id(target)]
                self.step[i, symbol] = log((times + 1 / 257) / total)

    def log_probability(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each string ``data[start:end]``."""
        order = np.argsort(starts - ends, kind="stable")  # longest first: those still running are a prefix
        at, length = starts[order], (ends - starts)[order]
        state = np.zeros(len(order), np.int32)
        score = np.zeros(len(order))
        running = len(order)
        for k in range(int(length[0]) if running else 0):
            running = int(np.searchsorted(-length[:running], -k, "left"))
            symbol = data[at[:running] + k]
            score[:running] += self.step[state[:running], symbol]
            state[:running] = self.next[state[:running], symbol]
        score += self.end[state]
        out = np.empty(len(order))
        out[order] = score
        return out


def infer(examples: Sequence[bytes], alpha: float = 0.01) -> Automaton:
    """Merge compatible states, most visited first, until each state left differs from all others."""
    root = _prefix_tree(examples)
    width = sqrt(0.5 * log(2 / alpha))
    final = [root]
    while True:
        kept = {id(s) for s in final}
        border = [(step[0], -i, -symbol, s, symbol) for i, s in enumerate(final) for symbol, step in s.next.items() if id(step[1]) not in kept]
        if not border:
            return Automaton(final)
        _, _, _, parent, symbol = max(border, key=lambda b: b[:3])
        state = parent.next[symbol][1]
        for other in final:
            if _compatible(other, state, width):
                parent.next[symbol][1] = other
                _fold(other, state)
                break
        else:
            final.append(state)
