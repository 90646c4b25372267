"""TreeSHAP equals brute-force Shapley values of the cover-weighted game."""

from itertools import combinations
from math import factorial

import numpy as np

from basketry.operators.explain import Tree, ensemble_shap, tree_predict, tree_shap_values


def small_tree() -> Tree:
    # Depth-3 tree over 3 features; feature 0 is split twice on one path.
    left = np.array([1, 3, 5, -1, -1, 7, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, 8, -1, -1, -1])
    feature = np.array([0, 1, 2, -1, -1, 0, -1, -1, -1])
    threshold = np.array([0.5, 0.3, 0.7, 0, 0, 0.8, 0, 0, 0])
    value = np.array([0, 0, 0, 1.0, -2.0, 0, 4.0, 3.0, -1.0])
    cover = np.array([100, 40, 60, 10, 30, 35, 25, 20, 15], dtype=float)
    return Tree(left, right, feature, threshold, value, cover)


def cond_expectation(t: Tree, x: np.ndarray, known: set, node: int = 0) -> float:
    if t.left[node] < 0:
        return t.value[node]
    f = t.feature[node]
    if f in known:
        nxt = t.left[node] if x[f] <= t.threshold[node] else t.right[node]
        return cond_expectation(t, x, known, nxt)
    lw = t.cover[t.left[node]] / t.cover[node]
    rw = t.cover[t.right[node]] / t.cover[node]
    return lw * cond_expectation(t, x, known, t.left[node]) + rw * cond_expectation(t, x, known, t.right[node])


def brute_force(t: Tree, x: np.ndarray, d: int) -> np.ndarray:
    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for k in range(len(others) + 1):
            for s in combinations(others, k):
                w = factorial(len(s)) * factorial(d - len(s) - 1) / factorial(d)
                phi[i] += w * (cond_expectation(t, x, set(s) | {i}) - cond_expectation(t, x, set(s)))
    return phi


def test_matches_brute_force_and_adds_up():
    t = small_tree()
    rng = np.random.default_rng(0)
    X = rng.uniform(0, 1, size=(40, 3))
    got = tree_shap_values(t, X)
    for r in range(len(X)):
        np.testing.assert_allclose(got[r], brute_force(t, X[r], 3), atol=1e-10)
    phi, base = ensemble_shap([t, t], [1.0, 0.1], X)
    np.testing.assert_allclose(phi.sum(axis=1) + base, 1.1 * tree_predict(t, X), atol=1e-9)
