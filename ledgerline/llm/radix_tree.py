"""A radix tree over byte keys whose nodes change their layout with the number of children."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

LISTED, INDEXED = 16, 48


class Node:
    """The part of a key that all keys below share (``path``), and a child for each byte that follows.

    Few children are found in a list of their bytes, more through an index of 256 places, and many
    have a place of their own for every byte.
    """

    __slots__ = ("path", "value", "children", "index")

    def __init__(self, path: bytes, value: Any = None) -> None:
        self.path, self.value, self.children, self.index = path, value, [], bytearray()

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.children[byte]
        at = self.index.find(byte) if len(self.index) <= LISTED else self.index[byte] - 1
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        if self.index is None:
            self.children[byte] = node
            return
        count = len(self.children)
        if count == LISTED:
            listed, self.index = self.index, bytearray(256)
            for at, own in enumerate(listed):
                self.index[own] = at + 1
        elif count == INDEXED:
            self.children, self.index = [self.children[at - 1] if at else None for at in self.index], None
            self.children[byte] = node
            return
        if count < LISTED:
            self.index.append(byte)
        else:
            self.index[byte] = count + 1
        self.children.append(node)


class RadixTree:
    """Distinct byte keys with a value each."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: Any) -> None:
        node, at = self.root, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                same = next((i for i, (a, b) in enumerate(zip(path, key[at:at + len(path)])) if a != b), len(key) - at)
                lower = Node(path[same + 1:], node.value)
                lower.children, lower.index = node.children, node.index
                node.path, node.value, node.children, node.index = path[:same], None, [], bytearray()
                node.add(path[same], lower)
                path = node.path
            at += len(path)
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.add(key[at], Node(key[at + 1:], value))
                return
            node, at = below, at + 1

    def upwards(self) -> Iterator[tuple[Node, int, int, int]]:
        """Every node after the nodes below it: (node, its number, its parent's number, length of the key before its path)."""
        order, waiting = [], [(self.root, -1, 0)]
        while waiting:
            node, parent, start = waiting.pop()
            own, end = len(order), start + len(node.path) + 1
            order.append((node, own, parent, start))
            waiting.extend((child, own, end) for child in node.children if child is not None)
        return reversed(order)
