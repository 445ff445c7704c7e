"""An adaptive radix tree over byte strings that counts how many pass through each of its edges.

Nodes grow with their children: up to 16 are kept in sorted order, up to 48
behind an index of 256 bytes, and more in a table of 256.
Bytes without a fork are kept together on the edge to a node.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Node:
    """``edge`` leads here from the parent.  ``count`` keys pass, and ``least`` is the smallest value among them."""

    __slots__ = ("edge", "count", "least", "keys", "children")

    def __init__(self, edge: bytes, count: int, least: int):
        self.edge, self.count, self.least = edge, count, least
        self.keys: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.keys is None:  # a table of 256
            return self.children[byte]
        if len(self.keys) == 256:  # an index, 0 where there is no child
            place = self.keys[byte]
            return self.children[place - 1] if place else None
        place = self.keys.find(byte)
        return self.children[place] if place >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child or replace the one behind ``byte``, in the next larger layout if this one is full."""
        if self.keys is None:
            self.children[byte] = node
        elif len(self.keys) == 256:
            if self.keys[byte]:
                self.children[self.keys[byte] - 1] = node
            elif len(self.children) < 48:
                self.children.append(node)
                self.keys[byte] = len(self.children)
            else:
                self.children = [self.children[place - 1] if place else None for place in self.keys]
                self.keys = None
                self.children[byte] = node
        elif (place := self.keys.find(byte)) >= 0:
            self.children[place] = node
        elif len(self.keys) < 16:
            place = bisect_left(self.keys, byte)
            self.keys.insert(place, byte)
            self.children.insert(place, node)
        else:
            index = bytearray(256)
            for place, known in enumerate(self.keys, 1):
                index[known] = place
            self.keys = index
            self.put(byte, node)


class RadixTree:
    """Keys with a value each; equal keys count as often as they are added."""

    def __init__(self):
        self.root = Node(b"", 0, 0)

    def add(self, key: bytes, value: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                node.put(key[at], Node(key[at:], 1, value))
                return
            edge = below.edge
            if not key.startswith(edge, at):
                same = next((i for i, (a, b) in enumerate(zip(edge, memoryview(key)[at:])) if a != b), min(len(edge), len(key) - at))
                fork = Node(edge[:same], below.count, below.least)
                below.edge = edge[same:]
                fork.put(below.edge[0], below)
                node.put(key[at], fork)
                below = fork
            below.count += 1
            below.least = min(below.least, value)
            node, at = below, at + len(below.edge)

    def prefixes(self, width: int) -> Iterator[tuple[bytes, int, int, int]]:
        """Every prefix whose length is a multiple of ``width``: its last ``width`` bytes, how many units, count and least value.

        A prefix comes before those that are longer by it.
        """
        stack = [(self.root, b"", 0)]
        while stack:
            node, left, units = stack.pop()
            path = left + node.edge
            whole = len(path) // width
            for unit in range(whole):
                yield path[unit * width : (unit + 1) * width], units + unit + 1, node.count, node.least
            rest = path[whole * width :]
            stack += [(child, rest, units + whole) for child in node.children if child]
