"""An adaptive radix tree over byte strings."""

from __future__ import annotations

from typing import Any

# Children above this number stand in a table with a slot for every byte.
MOST_LISTED = 48


class Node:
    """A node with the bytes that lead to it from its parent (path compression) and, if a key ends here, its value.

    Few children are kept as a string of their first bytes beside a list, many in a table of 256 slots.
    """

    __slots__ = ("prefix", "bytes", "children", "value", "key")

    def __init__(self, prefix: bytes, key: bytes, value: Any = None):
        self.prefix, self.key, self.value = prefix, key, value
        self.bytes: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.children[byte]
        at = self.bytes.find(byte)
        return None if at < 0 else self.children[at]

    def put(self, byte: int, node: Node) -> None:
        if self.bytes is None:
            self.children[byte] = node
        elif (at := self.bytes.find(byte)) >= 0:
            self.children[at] = node
        elif len(self.children) < MOST_LISTED:
            self.bytes.append(byte)
            self.children.append(node)
        else:
            table: list[Node | None] = [None] * 256
            for b, child in zip(self.bytes, self.children, strict=True):
                table[b] = child
            table[byte] = node
            self.bytes, self.children = None, table

    def __iter__(self):
        return (c for c in self.children if c is not None)


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most
    low, high = 0, most
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, value: Any) -> None:
    """Adds a key that the tree does not hold yet. The root's prefix is empty."""
    node, at = root, 0
    while True:
        if at == len(key):
            node.value, node.key = value, key
            return
        child = node.child(key[at])
        if child is None:
            node.put(key[at], Node(key[at:], key, value))
            return
        shared = common_length(child.prefix, key[at:at + len(child.prefix)])
        if shared < len(child.prefix):
            between = Node(child.prefix[:shared], key)
            child.prefix = child.prefix[shared:]
            between.put(child.prefix[0], child)
            node.put(key[at], between)
            child = between
        node, at = child, at + shared
