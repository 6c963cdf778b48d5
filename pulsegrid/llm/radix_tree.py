"""An adaptive radix tree over byte strings, built in one task from a slice of the keys."""

from __future__ import annotations

from bisect import bisect


class Node:
    """A compressed path, the value of a key that ends after it, and children by their next byte.

    Children lie in the smallest layout that holds them: 4 or 16 sorted bytes beside
    their children, an index of 256 places into 48 children, or 256 children by byte.
    """

    __slots__ = ("path", "value", "width", "labels", "children")

    def __init__(self, path: bytes = b"", value=None):
        self.path, self.value = path, value
        self.width, self.labels, self.children = 4, bytearray(), []

    def find(self, byte: int) -> Node | None:
        if self.width == 256:
            return self.children[byte]
        if self.width == 48:
            return self.children[self.labels[byte] - 1] if self.labels[byte] else None
        at = self.labels.find(byte)
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        """Add a child under a byte that has none yet."""
        if self.width < 256 and len(self.children) == self.width:
            self._grow()
        if self.width == 256:
            self.children[byte] = child
        elif self.width == 48:
            self.children.append(child)
            self.labels[byte] = len(self.children)
        else:
            at = bisect(self.labels, byte)
            self.labels.insert(at, byte)
            self.children.insert(at, child)

    def _grow(self) -> None:
        if self.width == 4:
            self.width = 16
        elif self.width == 16:
            index = bytearray(256)
            for place, byte in enumerate(self.labels, 1):
                index[byte] = place
            self.width, self.labels = 48, index
        else:
            self.children = [self.children[place - 1] if place else None for place in self.labels]
            self.width, self.labels = 256, bytearray()

    def branches(self) -> list[tuple[int, Node]]:
        """Bytes and children, in the order of the bytes."""
        if self.width == 256:
            return [(byte, child) for byte, child in enumerate(self.children) if child]
        if self.width == 48:
            return [(byte, self.children[place - 1]) for byte, place in enumerate(self.labels) if place]
        return list(zip(self.labels, self.children))

    def _split(self, at: int) -> None:
        """Cut the path, so that this node ends after `at` bytes and a child holds the rest."""
        lower = Node(self.path[at + 1:], self.value)
        lower.width, lower.labels, lower.children = self.width, self.labels, self.children
        byte, self.path, self.value = self.path[at], self.path[:at], None
        self.width, self.labels, self.children = 4, bytearray(), []
        self.add(byte, lower)

    def insert(self, key: bytes, value) -> None:
        """Add a key below this node; a key that is there already gets the new value."""
        node, at = self, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                part = key[at:at + len(path)]
                node._split(next((i for i, (x, y) in enumerate(zip(path, part)) if x != y), len(part)))
            at += len(node.path)
            if at == len(key):
                node.value = value
                return
            child = node.find(key[at])
            if child is None:
                node.add(key[at], Node(key[at + 1:], value))
                return
            node, at = child, at + 1
