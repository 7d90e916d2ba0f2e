"""An adaptive radix tree over byte strings.

Inner nodes store their children in a layout that fits their number: up to 16 as a sorted
list, up to 48 behind an index of 256 bytes, more in a table of 256.  Bytes that all keys
below a node share are kept in the node instead of in nodes of their own.
"""

from __future__ import annotations

import os.path
from bisect import bisect_left
from collections.abc import Iterator

_SMALL, _MIDDLE = 16, 48


class Node:
    """``path`` has the bytes between the parent's branching byte and this node's own;
    ``value`` belongs to the key that ends here, if one does."""

    __slots__ = ("path", "value", "keys", "below")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value = path, value
        self.keys: bytearray | None = bytearray()  # None: ``below`` has a place for every byte
        self.below: list = []

    def child(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.below[byte]
        if len(self.keys) == 256:
            place = self.keys[byte]
            return self.below[place - 1] if place else None
        place = bisect_left(self.keys, byte)
        return self.below[place] if place < len(self.keys) and self.keys[place] == byte else None

    def set_child(self, byte: int, node: Node) -> None:
        if self.keys is not None and len(self.keys) < 256:
            place = bisect_left(self.keys, byte)
            if place < len(self.keys) and self.keys[place] == byte:
                self.below[place] = node
                return
            if len(self.below) < _SMALL:
                self.keys.insert(place, byte)
                self.below.insert(place, node)
                return
            index = bytearray(256)
            for n, key in enumerate(self.keys, 1):
                index[key] = n
            self.keys = index
        if self.keys is not None:
            if self.keys[byte]:
                self.below[self.keys[byte] - 1] = node
                return
            if len(self.below) < _MIDDLE:
                self.below.append(node)
                self.keys[byte] = len(self.below)
                return
            self.below, self.keys = [self.below[n - 1] if n else None for n in self.keys], None
        self.below[byte] = node

    def children(self) -> Iterator[tuple[int, Node]]:
        """Branching bytes and children, in the order of the bytes."""
        if self.keys is None:
            return ((b, node) for b, node in enumerate(self.below) if node is not None)
        if len(self.keys) == 256:
            return ((b, self.below[n - 1]) for b, n in enumerate(self.keys) if n)
        return zip(self.keys, self.below)


def insert(root: Node, key: bytes, value: object) -> None:
    """Adds a key that the tree does not hold yet; ``root`` has an empty path."""
    node, at = root, 0
    while at < len(key):
        byte = key[at]
        below = node.child(byte)
        if below is None:
            node.set_child(byte, Node(key[at + 1:], value))
            return
        at += 1
        path = below.path
        if key.startswith(path, at):
            node, at = below, at + len(path)
            continue
        shared = len(os.path.commonprefix([path, key[at:at + len(path)]]))
        fork = Node(path[:shared])
        below.path = path[shared + 1:]
        fork.set_child(path[shared], below)
        node.set_child(byte, fork)
        node, at = fork, at + shared
    node.value = value
