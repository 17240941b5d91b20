"""A double-array trie of byte strings (Aoe, 1989), with vectorized search from every position in a batch."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State ``s`` transitions on a byte to ``t = base[s] + byte`` if ``check[t]`` is ``s``. State 0 is the root.

    ``value`` holds the value of the key that ends at a state, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie, assigning each state the first base at which all of its child slots are free."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" * 256 + bytes(512))
        first_free = 256
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte, slot = min(children), (
                first_free := occupied.index(0, first_free)
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            base[state] = slot - min_byte
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
            for byte, group in children.items():
                occupied[base[state] + byte], check[base[state] + byte] = 1, state
                queue.append((base[state] + byte, depth + 1, group))

        def to_dense_array(slots: dict[int, int], default: int) -> np.ndarray:
            return np.array(
                [slots.get(slot, default) for slot in range(len(occupied))], np.int32
            )

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, -1),
            to_dense_array(value, -1),
        )

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and values of matches within the segments of ``data``, for each length from 1 up."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(positions):
            next_states = self.base[states] + data[positions]
            active = np.flatnonzero(self.check[next_states] == states)
            positions = positions[active] + 1
            states = next_states[active]
            length = length + 1
            values = self.value[states]
            matched = np.flatnonzero(values >= 0)
            yield positions[matched] - length, values[matched]
            active = np.flatnonzero(~is_boundary[positions])
            positions = positions[active]
            states = states[active]
