"""A sorted set with O(log n) lower-bound lookup."""

import random
from dataclasses import dataclass
from typing import Any


@dataclass(slots=True)
class _Node:
    key: Any
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class BalancedTree:
    """A treap: a binary search tree balanced by random heap priorities."""

    def __init__(self):
        self._root = None
        self._chance = random.Random(0)

    def add(self, key: Any) -> None:
        """Insert a key."""
        left, right = _split(self._root, key)
        self._root = _merge(_merge(left, _Node(key, self._chance.random())), right)

    def pop_at_least(self, bound: Any) -> Any:
        """Remove and return the smallest key >= `bound`, or return None if there is none."""
        left, right = _split(self._root, bound)
        key, right = _pop_smallest(right) if right else (None, None)
        self._root = _merge(left, right)
        return key


def _split(node: _Node | None, bound: Any) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < bound:
        node.right, right = _split(node.right, bound)
        return node, right
    left, node.left = _split(node.left, bound)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def _pop_smallest(node: _Node) -> tuple[Any, _Node | None]:
    if node.left is None:
        return node.key, node.right
    key, node.left = _pop_smallest(node.left)
    return key, node
