"""Segment tree of character and token counts over a document's pre-tokens."""

import numpy as np

CHARS, TOKENS = 0, 1


class SegmentTree:
    """An array-backed complete binary tree: node ``n`` is the sum of nodes ``2n`` and ``2n + 1``.

    Each node holds a character count and a token count. Leaves may be empty.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._first_leaf = len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from ``leaves``, padding with empty leaves up to a power of two."""
        level_start = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * level_start, 2), "<i4")
        nodes[level_start : level_start + len(leaves)] = leaves
        while level_start > 1:
            children = nodes[level_start : 2 * level_start]
            nodes[level_start // 2 : level_start] = children[::2] + children[1::2]
            level_start //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialize a tree from the output of :meth:`to_bytes`."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize the nodes as little-endian 32-bit integers."""
        return self._nodes.tobytes()

    @property
    def leaves(self) -> np.ndarray:
        """All leaves, including the trailing padding."""
        return self._nodes[self._first_leaf :]

    @property
    def tokens(self) -> int:
        """Total token count of the document."""
        return self._nodes.item(1, TOKENS)

    def leaf_at(self, position: int) -> int:
        """Return the index of the leaf containing a character position, clamped to the text."""
        node = 1
        position = min(max(position, 0), self._nodes.item(1, CHARS) - 1)
        while node < self._first_leaf:
            node *= 2
            if position >= (left_chars := self._nodes.item(node, CHARS)):
                node, position = node + 1, position - left_chars
        return node - self._first_leaf

    def chars_before(self, leaf_index: int) -> int:
        """Return the character offset at which a leaf starts."""
        node, num_chars = leaf_index + self._first_leaf, 0
        while node > 1:
            num_chars += self._nodes.item(node - 1, CHARS) if node % 2 else 0
            node //= 2
        return num_chars

    def replace(self, start_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute only their ancestors' sums."""
        start = start_leaf + self._first_leaf
        end = start + len(leaves)
        self._nodes[start:end] = leaves
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            children = self._nodes[2 * start : 2 * end]
            self._nodes[start:end] = children[::2] + children[1::2]
