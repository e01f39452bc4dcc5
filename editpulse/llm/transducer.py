"""Minimal acyclic transducers that map the terms of a sorted vocabulary to their place in it."""

from __future__ import annotations

import os.path
from collections.abc import Iterable
from dataclasses import astuple, dataclass

import numpy as np


@dataclass
class Transducer:
    """States are numbered; a transition's key is its state times 256 plus the byte, and keys ascend.

    ``skips`` holds for each transition how many terms that reach its state come
    before those behind it, so the skips on a term's way add up to its place.
    """

    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    accepting: np.ndarray

    @classmethod
    def built(cls, terms: Iterable[bytes]) -> Transducer:
        """The smallest transducer for distinct terms in ascending order; the last state is the first one entered."""
        states: dict[tuple, int] = {}
        way, last = [(False, ())], b""  # states on the last term's way that can still get transitions

        def close(depth: int) -> None:
            while len(way) > depth + 1:
                state = states.setdefault(way.pop(), len(states))
                accepting, moves = way[-1]
                way[-1] = (accepting, (*moves, (last[len(way) - 1], state)))

        for term in terms:
            shared = len(os.path.commonprefix([last, term]))
            close(shared)
            way += [(False, ())] * (len(term) - shared)
            way[-1] = (True, way[-1][1])
            last = term
        close(0)
        states[(*way[0], "first")] = len(states)

        keys, targets, skips, behind = [], [], [], []
        for state, (accepting, moves, *_) in enumerate(states):
            terms_before = int(accepting)
            for byte, target in moves:
                keys.append(state * 256 + byte)
                targets.append(target)
                skips.append(terms_before)
                terms_before += behind[target]
            behind.append(terms_before)
        return cls(
            np.array(keys, np.int64), np.array(targets, np.int32), np.array(skips, np.int32),
            np.array([accepting for accepting, *_ in states], bool),
        )

    def places(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The place of each term that begins at ``starts`` and ends before the next 0 byte; -1 for others.

        All terms take their steps together: one byte of each at a time.
        """
        found = np.full(len(starts), -1, np.int64)
        term, at = np.arange(len(starts)), starts
        state, place = np.full(len(starts), len(self.accepting) - 1), np.zeros(len(starts), np.int64)
        while len(term) and len(self.keys):
            byte = letters[at]
            ended = byte == 0
            known = ended & self.accepting[state]
            found[term[known]] = place[known]
            key = state * 256 + byte
            move = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            goes_on = (self.keys[move] == key) & ~ended
            move = move[goes_on]
            term, at, place = term[goes_on], at[goes_on] + 1, place[goes_on] + self.skips[move]
            state = self.targets[move].astype(np.int64)
        return found

    def to_bytes(self) -> list[bytes]:
        """The arrays as bytes, in the order of the fields."""
        return [array.tobytes() for array in astuple(self)]

    @classmethod
    def from_bytes(cls, keys: bytes, targets: bytes, skips: bytes, accepting: bytes) -> Transducer:
        """The transducer that ``to_bytes`` wrote."""
        types = (np.int64, np.int32, np.int32, bool)
        return cls(*(np.frombuffer(x, t) for x, t in zip((keys, targets, skips, accepting), types, strict=True)))
