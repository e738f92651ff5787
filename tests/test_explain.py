import itertools
import math
import tempfile

import numpy as np
import pytest

from vendora.plans import explain as ex

NAMES = ("a", "b", "c", "d")


def _tree_value(tree, node, subset, x):
    left, right, feature, threshold, value, count = tree[node]
    if left < 0:
        return value
    if feature in subset:
        return _tree_value(tree, left if x[feature] <= threshold else right, subset, x)
    lc, rc = tree[left][5], tree[right][5]
    return (lc * _tree_value(tree, left, subset, x) + rc * _tree_value(tree, right, subset, x)) / count


def _brute_force(nodes, x, n):
    trees = {}
    for r in nodes:
        trees.setdefault(r[0], {})[r[1]] = tuple(r[2:])

    def f(subset):
        return sum(_tree_value(tree, 0, subset, x) for tree in trees.values())

    phi = np.zeros(n)
    for j in range(n):
        others = [m for m in range(n) if m != j]
        for size in range(n):
            w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            for s in itertools.combinations(others, size):
                phi[j] += w * (f(set(s) | {j}) - f(set(s)))
    return phi, f(set())


def test_ranking_orders_by_mean_absolute_value(spark):
    att = spark.createDataFrame([(1, "x", 1.0, -5.0), (2, "x", 1.0, 1.0), (1, "y", 1.0, 2.0), (2, "y", 1.0, 2.5)],
                                "id int, feature string, value double, phi double")
    got = [(r.feature, r.mean_abs_phi) for r in ex.attribution_ranking(att, k=1).collect()]
    assert got == [("x", 3.0)]
