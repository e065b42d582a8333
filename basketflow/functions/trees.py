"""Trees of a fitted Spark ML tree ensemble as arrays, for use outside the JVM."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle


@dataclass
class TreeArrays:
    """All nodes of all trees; a leaf points to itself."""

    roots: np.ndarray
    weights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Weighted sum of the trees' values for each row of features."""
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for root, weight in zip(self.roots, self.weights):
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                below = rows[at_row, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            total += weight * self.value[node]
        return total


    def reach(self, rows: np.ndarray, columns: list[int]) -> np.ndarray:
        """Which nodes each row can reach if only the features ``columns``, its own, are known."""
        open_nodes = np.zeros((len(self.value), len(rows)), bool)
        open_nodes[self.roots] = True
        place = {f: k for k, f in enumerate(columns)}
        for node in np.flatnonzero(self.left != np.arange(len(self.left))):  # parents come before children
            below = above = open_nodes[node]
            if self.feature[node] in place:
                side = rows[:, place[self.feature[node]]] <= self.threshold[node]
                below, above = below & side, above & ~side
            open_nodes[self.left[node]], open_nodes[self.right[node]] = below, above
        return open_nodes

    def predict_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Predictions for every pair of two sets of rows, given what each can ``reach``
        by its own features: of each tree, both together can reach just one leaf."""
        total = np.zeros((a.shape[1], b.shape[1]))
        leaf = self.left == np.arange(len(self.left))
        for first, last, weight in zip(self.roots, [*self.roots[1:], len(leaf)], self.weights):
            own = np.flatnonzero(leaf[first:last]) + first
            total += weight * ((a[own] * self.value[own, None]).T @ b[own].astype(float))
        return total


def tree_arrays(model) -> TreeArrays:
    """Read the splits of a gradient-boosted or random-forest model (continuous features)."""
    nodes: list[list[float]] = []

    def add(node) -> int:
        place = len(nodes)
        nodes.append([0, np.inf, place, place, node.prediction()])
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            nodes[place][:2] = [split.featureIndex(), split.threshold()]
            nodes[place][2] = add(node.leftChild())
            nodes[place][3] = add(node.rightChild())
        return place

    roots = [add(tree._java_obj.rootNode()) for tree in model.trees]
    feature, threshold, left, right, value = np.array(nodes).T
    return TreeArrays(np.array(roots), np.array(model.treeWeights), feature.astype(int), threshold,
                      left.astype(int), right.astype(int), value, max(t.depth for t in model.trees))


# Fitted trees are sent to Python workers, which may lack this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
