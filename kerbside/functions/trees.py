"""Binary decision trees, and the expressions that send a row through them."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, transform

from kerbside.functions.large_models import apply_model, leaf_answers
from kerbside.functions.sql_text import double_literal, identifier

# With more nodes than this, planning a forest as an expression would take longer than running it.
_MAX_INLINE_NODES = 20_000


@dataclass(frozen=True)
class Node:
    """A node and everything below it.

    The root has number 1. Node n sends rows whose ``feature`` is at most ``threshold`` to its
    first child, number 2n, and the others to its second, number 2n + 1. A leaf has no children.
    """

    number: int
    vote: int
    feature: str | None = None
    threshold: float | None = None
    children: tuple["Node", ...] = ()

    @property
    def depth(self) -> int:
        return self.number.bit_length() - 1

    def walk(
        self, path: tuple["Step", ...] = ()
    ) -> Iterator[tuple["Node", tuple["Step", ...]]]:
        """Every node from this one down, parents first, with the steps that lead to it."""
        yield self, path
        for comparison, child in zip(("<=", ">"), self.children):
            yield from child.walk((*path, Step(self, comparison)))

    def cut_at(self, depth: int) -> "Node":
        """The tree with its nodes at ``depth`` turned into leaves."""
        if self.depth >= depth:
            return Node(self.number, self.vote)
        return replace(
            self, children=tuple(child.cut_at(depth) for child in self.children)
        )


class Step(NamedTuple):
    """A test passed on the way down a tree."""

    split: Node
    comparison: str


@dataclass(frozen=True)
class Forest:
    """The roots of one or more trees by tree number."""

    name: str
    trees: Mapping[int, Node]

    def reduced_to(self, tree_count: int, depth: int) -> "Forest":
        """The first ``tree_count`` trees, cut at ``depth``."""
        numbers = sorted(self.trees)[:tree_count]
        return Forest(
            self.name, {number: self.trees[number].cut_at(depth) for number in numbers}
        )


def _tree_traversal_sql(node: Node, answer: Callable[[Node], int]) -> str:
    if not node.children:
        return f"{answer(node)}L"
    low, high = (_tree_traversal_sql(child, answer) for child in node.children)
    if low == high:
        return low
    return f"if({identifier(node.feature)} <= {double_literal(node.threshold)}, {low}, {high})"


def _leaf_values(forest: Forest, answer: Callable[[Node], int]) -> Column:
    """An array of the answer of the leaf that the row ends at in each tree."""
    nodes, first_children = list(forest.trees.values()), []
    for node in nodes:
        first_children.append(len(nodes) if node.children else 0)
        nodes += node.children
    features = sorted({node.feature for node in nodes if node.children})
    if len(nodes) <= _MAX_INLINE_NODES or not features:
        descents = (_tree_traversal_sql(root, answer) for root in forest.trees.values())
        return expr(f"array({', '.join(descents)})")

    arrays = (
        np.arange(len(forest.trees)),
        np.array(
            [features.index(node.feature) if node.children else 0 for node in nodes]
        ),
        np.array([node.threshold for node in nodes], dtype=float),
        np.array(first_children),
        np.array([answer(node) for node in nodes]),
    )
    return apply_model(leaf_answers, arrays, features, "array<long>")


def count_votes(forest: Forest) -> Column:
    """The number of trees whose leaf votes 1."""
    # Under a higher-order function the trees are walked as they stand. Added up with +, they
    # would be generated into one method too long for the JIT compiler, and run far slower.
    ballots = _leaf_values(forest, lambda leaf: int(leaf.vote == 1))
    return aggregate(ballots, lit(0), lambda total, ballot: total + ballot.cast("int"))


def leaf_numbers(forest: Forest) -> Column:
    """The number of the leaf that the row ends at in each tree, in the order of the trees."""
    return transform(_leaf_values(forest, lambda leaf: leaf.number), lambda leaf: leaf)


def majority_vote(vote_count: Column, tree_count: Column | int) -> Column:
    """1.0 if more than half of the trees vote 1, else 0.0."""
    return (vote_count * 2 > tree_count).cast("double")


def prediction(forest: Forest | None) -> Column:
    """The forest's majority vote; null if there is no forest."""
    if forest is None:
        return lit(None).cast("double")
    return majority_vote(count_votes(forest), len(forest.trees))
