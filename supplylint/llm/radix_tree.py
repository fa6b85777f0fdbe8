"""An adaptive radix tree over byte strings, for use inside one Spark task."""

from __future__ import annotations


class Edges:
    """Children of a node by the first byte of their path.

    The layout follows their number: up to 16 stand behind a short list of bytes, up to
    48 behind a table of 256 places, more in 256 slots of their own."""

    __slots__ = ("bytes", "kids")

    def __init__(self) -> None:
        self.bytes: bytearray | None = bytearray()
        self.kids: list = []

    def get(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.kids[byte]
        if len(self.bytes) == 256:
            place = self.bytes[byte]
            return self.kids[place - 1] if place else None
        place = self.bytes.find(byte)
        return self.kids[place] if place >= 0 else None

    def put(self, byte: int, kid: Node) -> None:
        """Add a child, or replace the one that begins with this byte."""
        if self.bytes is None:
            self.kids[byte] = kid
            return
        table = len(self.bytes) == 256
        place = self.bytes[byte] - 1 if table else self.bytes.find(byte)
        if place >= 0:
            self.kids[place] = kid
        elif len(self.kids) == 48:
            slots: list = [None] * 256
            for b in range(256):
                slots[b] = self.get(b)
            slots[byte] = kid
            self.bytes, self.kids = None, slots
        else:
            if not table and len(self.kids) == 16:
                places = bytearray(256)
                for at, b in enumerate(self.bytes):
                    places[b] = at + 1
                self.bytes, table = places, True
            self.kids.append(kid)
            if table:
                self.bytes[byte] = len(self.kids)
            else:
                self.bytes.append(byte)

    def all(self) -> list[Node]:
        return self.kids if self.bytes is not None else [k for k in self.kids if k is not None]


class Node:
    """A node with the bytes that lead to it from its parent.

    ``values`` are those of the keys that end here, ``sample`` is the extra value of one
    key that passes through."""

    __slots__ = ("path", "values", "sample", "edges")

    def __init__(self, path: bytes, values: list, sample: object) -> None:
        self.path, self.values, self.sample, self.edges = path, values, sample, Edges()


def common(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, value: object, extra: object = None) -> None:
    """Add a key; keys may repeat, be empty or begin one another."""
    node, at = root, 0
    while at < len(key):
        kid = node.edges.get(key[at])
        if kid is None:
            node.edges.put(key[at], Node(key[at:], [value], extra))
            return
        if not key.startswith(kid.path, at):
            same = common(kid.path, key[at : at + len(kid.path)])
            upper = Node(kid.path[:same], [], kid.sample)
            kid.path = kid.path[same:]
            upper.edges.put(kid.path[0], kid)
            node.edges.put(key[at], upper)
            kid = upper
        node, at = kid, at + len(kid.path)
    node.values.append(value)
