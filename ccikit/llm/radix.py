"""A radix tree over byte strings whose nodes grow with the number of their children.

A node keeps the bytes that all its keys share and finds its children by the next byte: up
to 16 in a short list, up to 48 through an index of positions, more through a table of 256.
"""

from __future__ import annotations

from collections.abc import Iterator

SMALL, MEDIUM = 16, 48


class Node:
    """Keys that begin with the path to here and ``prefix``; ``values`` belong to the key that ends here."""

    __slots__ = ("prefix", "values", "bytes", "places", "children")

    def __init__(self, prefix: bytes):
        self.prefix = prefix
        self.values: list | None = None
        self.bytes: bytearray | None = bytearray()  # first bytes of a small node's children
        self.places: bytearray | None = None  # a medium node's child for each byte: its position + 1
        self.children: list[Node | None] = []

    def child(self, byte: int) -> "Node | None":
        if self.bytes is not None:
            at = self.bytes.find(byte)
        elif self.places is not None:
            at = self.places[byte] - 1
        else:
            at = byte
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: "Node") -> None:
        """Set the child for ``byte``, in the next larger layout if this one is full."""
        if self.bytes is not None:
            at = self.bytes.find(byte)
            if at >= 0:
                self.children[at] = node
                return
            if len(self.children) < SMALL:
                self.bytes.append(byte)
                self.children.append(node)
                return
            self.places = bytearray(256)
            for k, first in enumerate(self.bytes):
                self.places[first] = k + 1
            self.bytes = None
        if self.places is not None:
            if self.places[byte]:
                self.children[self.places[byte] - 1] = node
                return
            if len(self.children) < MEDIUM:
                self.children.append(node)
                self.places[byte] = len(self.children)
                return
            table: list[Node | None] = [None] * 256
            for first in range(256):
                if self.places[first]:
                    table[first] = self.children[self.places[first] - 1]
            self.places, self.children = None, table
        self.children[byte] = node

    def items(self) -> "Iterator[tuple[int, Node]]":
        if self.bytes is not None:
            yield from zip(self.bytes, self.children)
        elif self.places is not None:
            yield from ((b, self.children[at - 1]) for b, at in enumerate(self.places) if at)
        else:
            yield from ((b, node) for b, node in enumerate(self.children) if node is not None)


def insert(root: Node, key: bytes, value) -> None:
    """Add ``value`` to the values of ``key``. The root's prefix must be empty."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            leaf = Node(key[at + 1:])
            node.put(key[at], leaf)
            node = leaf
            break
        first, at, prefix = key[at], at + 1, below.prefix
        if key.startswith(prefix, at):
            node, at = below, at + len(prefix)
            continue
        same = next((k for k, (a, b) in enumerate(zip(prefix, key[at:at + len(prefix)])) if a != b), min(len(prefix), len(key) - at))
        upper = Node(prefix[:same])  # the paths part inside the prefix: split it
        upper.put(prefix[same], below)
        below.prefix = prefix[same + 1:]
        node.put(first, upper)
        node, at = upper, at + same
    if node.values is None:
        node.values = []
    node.values.append(value)
