"""A double-array trie over byte strings, with vectorized prefix search from many positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_NONE = -1


class DoubleArrayTrie:
    """A trie that maps byte strings to integers.

    State s transitions to t = base[s] + byte if check[t] == s, and value[t] holds the value of the
    key that ends at t. State 0 is the root. See Aoe, "An Efficient Digital Search Algorithm by
    Using a Double-Array Structure" (1989).
    """

    def __init__(self, values: Mapping[bytes, int]):
        keys = sorted(key for key in values if key)
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1")
        search_start = 1
        queue = deque([(0, 0, keys)])
        while queue:
            state, depth, subtree_keys = queue.popleft()
            if subtree_keys and len(subtree_keys[0]) == depth:
                value[state], subtree_keys = values[subtree_keys[0]], subtree_keys[1:]
            children = {
                byte: [*child_keys]
                for byte, child_keys in groupby(
                    subtree_keys, key=lambda key: key[depth]
                )
            }
            if not children:
                continue
            # A single child fits any free slot. Branching nodes skip the dense region where
            # earlier searches failed.
            base[state] = _place(
                [*children], occupied, search_start if len(children) > 1 else 1
            )
            if len(children) > 1:
                search_start = max(search_start, base[state] - 256)
            for byte, child_keys in children.items():
                check[base[state] + byte] = state
                queue.append((base[state] + byte, depth + 1, child_keys))
        self.base, self.check, self.value = (
            _to_dense_array(entries, len(occupied) + 256, fill_value)
            for entries, fill_value in ((base, 0), (check, _NONE), (value, _NONE))
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, starts, values) for the matches of each length that end within `limits`."""
        states, length = np.zeros(len(starts), np.intp), 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            length += 1
            has_transition = self.check[next_states] == states
            values = self.value[next_states]
            matched = np.flatnonzero(has_transition & (values != _NONE))
            yield length, starts[matched], values[matched]
            active = np.flatnonzero(has_transition & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            states = next_states[active]


def _place(labels: list[int], occupied: bytearray, min_slot: int) -> int:
    """Allocate the first free slots from `min_slot` on that fit `labels`, and return their base."""
    slot = max(min_slot, labels[0])
    while True:
        free_slot = occupied.find(0, slot)
        slot = max(slot, len(occupied)) if free_slot < 0 else free_slot
        base = slot - labels[0]
        occupied.extend(bytes(max(0, base + labels[-1] + 1 - len(occupied))))
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base
        slot += 1


def _to_dense_array(entries: dict[int, int], size: int, fill_value: int) -> np.ndarray:
    array = np.full(size, fill_value, np.intp)
    array[list(entries)] = list(entries.values())
    return array
