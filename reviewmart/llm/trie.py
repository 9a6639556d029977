"""A byte trie with vectorised transitions for batches of inputs."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np

ROOT = 0
NO_STATE = -1


class ByteTrie:
    """A double-array trie: ``child = base[state] + byte`` is a valid transition if ``parent[child] == state``.

    :ivar states: maps every key prefix to its state, ordered by prefix length.
    :ivar value: the value of the key that ends at each state, or ``NO_STATE`` if no key ends there.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        next_bytes = defaultdict(set)
        for key in entries:
            for length in range(len(key)):
                next_bytes[key[:length]].add(key[length])
        self.states = {b"": ROOT}
        bases, size = {}, 256
        for prefix in sorted(next_bytes, key=len):
            base = bases[self.states[prefix]] = size - min(next_bytes[prefix])
            self.states.update(
                {prefix + bytes([byte]): base + byte for byte in next_bytes[prefix]}
            )
            size = base + max(next_bytes[prefix]) + 1
        self.base = np.zeros(size + 256, np.int32)
        self.parent = np.full(size + 256, NO_STATE, np.int32)
        self.value = np.full(size + 256, NO_STATE, np.int32)
        self.base[list(bases)] = list(bases.values())
        self.parent[list(self.states.values())[1:]] = [
            self.states[prefix[:-1]] for prefix in self.states if prefix
        ]
        self.value[[self.states[key] for key in entries]] = list(entries.values())

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the child state for each (state, byte) pair, or ``NO_STATE`` if there is no transition."""
        children = self.base[states] + symbols
        return np.where(self.parent[children] == states, children, NO_STATE)

    def child(self, state: int, byte: int) -> int:
        """Scalar version of :meth:`step`."""
        child = self.base.item(state) + byte
        return child if self.parent.item(child) == state else NO_STATE
