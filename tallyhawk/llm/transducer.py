"""A minimal acyclic transducer: a compact, read-only map from sorted terms to their ordinals."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """Edges sorted by edge (256 times the state they leave, plus a byte).

    Each leads to state target and skips the terms that come before all that follow it. State 0 is the start.
    """

    edge: np.ndarray
    target: np.ndarray
    skip: np.ndarray
    final: np.ndarray

    def ordinals(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Ordinals of the terms data[start:end], -1 for those that aren't in the map; all advance a byte at a time."""
        found = np.full(len(start), -1, np.int64)
        if not len(self.edge):
            return np.where((start == end) & self.final[0], 0, found)
        left, state, passed, place = np.arange(len(start)), np.zeros(len(start), np.int64), np.zeros(len(start), np.int64), start
        while len(left):
            done = place == end[left]
            ends = left[done]
            found[ends] = np.where(self.final[state[done]], passed[done], -1)
            left, state, passed, place = (x[~done] for x in (left, state, passed, place))
            wanted = state * 256 + data[place]
            at = np.minimum(np.searchsorted(self.edge, wanted), len(self.edge) - 1)
            known = self.edge[at] == wanted
            left, passed, place, at = left[known], passed[known], place[known] + 1, at[known]
            state, passed = self.target[at].astype(np.int64), passed + self.skip[at]
        return found


def build_transducer(terms: Iterable[bytes]) -> Transducer:
    """Build the smallest transducer for distinct terms in ascending order; ordinals count from 0.

    States with the same continuations become one as soon as no later term can change them.
    """
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, terms below, ((byte, target), ...))
    open_edges: list[dict[int, int]] = [{}]
    open_final = [False]

    def close(depth: int) -> int:
        """Freeze the deepest open state and hang it under the one before it, down to depth."""
        while len(open_edges) > depth:
            own = (open_final.pop(), *open_edges.pop().items())
            if (state := known.get(own)) is None:
                state = known[own] = len(states)
                states.append((own[0], own[0] + sum(states[t][1] for _, t in own[1:]), own[1:]))
            if open_edges:
                open_edges[-1][last[len(open_edges) - 1]] = state
        return state

    last = b""
    for term in terms:
        if term <= last and (last or open_final[0]):
            raise ValueError("terms must be distinct and in ascending order")
        shared = 0
        while shared < len(last) and term[shared] == last[shared]:
            shared += 1
        if len(open_edges) > shared + 1:
            close(shared + 1)
        last = term
        for _ in term[shared:]:
            open_edges.append({})
            open_final.append(False)
        open_final[len(term)] = True
    top = close(0)  # the start comes last, as all others are below it
    edge, target, skip = [], [], []
    for place, (final, _, own) in enumerate(reversed(states)):
        before = int(final)
        for byte, to in own:
            edge.append(place * 256 + byte)
            target.append(top - to)
            skip.append(before)
            before += states[to][1]
    return Transducer(np.array(edge, np.int64), np.array(target, np.int32), np.array(skip, np.int64), np.array([x[0] for x in reversed(states)], bool))
