"""Explaining the tree forecasters: Shapley attributions and split counts.

The table of a model's nodes (children, split feature and threshold, leaf
value and the count of training rows that reached it) is all that
path-dependent TreeSHAP needs:

* ``leaf_paths`` turns the node table into one record per leaf: its value and,
  for each distinct feature on the way from the root, the interval of values
  that leads to the leaf and the share of training rows that followed the path
  (the cover ratio). The model's size is fixed by its parameters (rounds x
  leaves), never by the data, so this small array travels to the executors
  inside the task closure.
* ``feature_attributions`` runs the explainer in ``mapInPandas`` over the
  distributed feature rows, in row blocks of bounded memory.

The value function of path-dependent TreeSHAP is linear in the leaves, and
for one leaf it is a product over the distinct features on its path: a
feature in the coalition contributes 1 or 0 (does the row fall in the
leaf's interval?), a feature outside contributes its cover ratio. The exact
Shapley value of such a product game comes from a small polynomial in the
coalition size, so every leaf is solved in closed form, vectorised over rows
and leaves. Paths shorter than the tree depth are padded with null players
(interval everything, ratio 1), which changes no one's value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.plans.features import FEATURE_COLUMNS
from vendora.plans.models import Forecasters, fold_features, shop_forecasters, whole_window
from vendora.plans.timeseries import TARGETS
from vendora.plans.trees import TreeParams

TOP_K = 15
ROW_BLOCK = 256


def split_counts(nodes: DataFrame, names=FEATURE_COLUMNS) -> DataFrame:
    """Number of internal nodes that split on each feature; features never
    used count 0."""
    spark = nodes.sparkSession
    domain = spark.createDataFrame(list(enumerate(names)), "feature int, name string")
    used = nodes.where(F.col("left") >= 0).groupBy("feature").agg(F.count(F.lit(1)).alias("splits"))
    return (domain.join(used, "feature", "left")
            .select("feature", F.col("name").alias("feature_name"),
                    F.coalesce("splits", F.lit(0)).alias("splits")))


class LeafPaths:
    """Every leaf of a tree ensemble as a padded product game.

    ``value`` (L,) is the leaf value; ``feature``,
    ``lo``, ``hi`` and ``ratio`` (L, D) hold, per distinct path feature, the
    interval (lo, hi] that reaches the leaf and the product of cover ratios.
    """

    def __init__(self, value, feature, lo, hi, ratio, n_features: int):
        self.value = np.asarray(value, dtype=float)
        self.feature = np.asarray(feature, dtype=np.int64)
        self.lo = np.asarray(lo, dtype=float)
        self.hi = np.asarray(hi, dtype=float)
        self.ratio = np.asarray(ratio, dtype=float)
        self.n_features = n_features

    @property
    def depth(self) -> int:
        return self.feature.shape[1]

    def expected_value(self) -> float:
        """The model's mean prediction under the training covers."""
        return float(np.sum(self.value * np.prod(self.ratio, axis=1)))


def leaf_paths(node_rows, n_features: int, max_nodes: int | None = None) -> LeafPaths:
    """Build the leaf games from node records (tree, node, left, right,
    feature, threshold, value, count). A row goes left when its feature is at
    most the threshold."""
    rows = list(node_rows)
    if max_nodes is not None and len(rows) > max_nodes:
        raise ValueError(f"model has {len(rows)} nodes, more than the bound {max_nodes}")
    by_tree: dict[int, dict[int, tuple]] = {}
    for r in rows:
        by_tree.setdefault(int(r[0]), {})[int(r[1])] = tuple(r[2:])
    leaves = []
    for nodes in by_tree.values():
        stack = [(0, {})]
        while stack:
            node, path = stack.pop()
            left, right, feature, threshold, value, count = nodes[node]
            if left < 0:
                leaves.append((float(value), path))
                continue
            for child, goes_left in ((left, True), (right, False)):
                share = float(nodes[child][5]) / float(count) if count else 0.0
                lo, hi, ratio = path.get(feature, (-math.inf, math.inf, 1.0))
                if goes_left:
                    hi = min(hi, float(threshold))
                else:
                    lo = max(lo, float(threshold))
                stack.append((child, {**path, feature: (lo, hi, ratio * share)}))
    depth = max([len(p) for _, p in leaves] + [1])
    n = len(leaves)
    feature = np.zeros((n, depth), dtype=np.int64)
    lo = np.full((n, depth), -np.inf)
    hi = np.full((n, depth), np.inf)
    ratio = np.ones((n, depth))
    value = np.zeros(n)
    for i, (v, path) in enumerate(leaves):
        value[i] = v
        for j, (f, (a, b, c)) in enumerate(sorted(path.items())):
            feature[i, j], lo[i, j], hi[i, j], ratio[i, j] = f, a, b, c
    return LeafPaths(value, feature, lo, hi, ratio, n_features)


def _shapley_weights(d: int) -> np.ndarray:
    """w[s] = s! (d - 1 - s)! / d!: the weight of a coalition of size s."""
    return np.array([math.factorial(s) * math.factorial(d - 1 - s) / math.factorial(d) for s in range(d)])


def shap_values(x: np.ndarray, paths: LeafPaths) -> np.ndarray:
    """Exact path-dependent Shapley values, shape (rows, features).

    For leaf value v, cover ratios r and indicators z of the row:
    phi_j = v (z_j - r_j) sum_s w[s] e_s, where e_s is the coefficient of t^s
    in prod_{m != j} (r_m + z_m t).
    """
    n, d = x.shape[0], paths.depth
    weights = _shapley_weights(d)
    out = np.zeros((n, paths.n_features))
    onehot = [np.zeros((len(paths.value), paths.n_features)) for _ in range(d)]
    for j in range(d):
        onehot[j][np.arange(len(paths.value)), paths.feature[:, j]] = 1.0
    r = paths.ratio[None, :, :]
    z = ((x[:, paths.feature] > paths.lo[None]) & (x[:, paths.feature] <= paths.hi[None])).astype(float)
    for j in range(d):
        poly = np.zeros((n, len(paths.value), d))
        poly[:, :, 0] = 1.0
        for m in range(d):
            if m == j:
                continue
            shifted = np.zeros_like(poly)
            shifted[:, :, 1:] = poly[:, :, :-1] * z[:, :, m:m + 1]
            poly = poly * r[:, :, m:m + 1] + shifted
        phi = paths.value[None, :] * (z[:, :, j] - r[:, :, j]) * (poly @ weights)
        out += phi @ onehot[j]
    return out


def attribution_frame(features: DataFrame, paths: LeafPaths, id_cols, names=FEATURE_COLUMNS) -> DataFrame:
    """One row per input row and feature: (id columns, feature, value, phi).

    Work runs where the rows are, ``ROW_BLOCK`` rows at a time.
    """
    id_cols = list(id_cols)
    names = list(names)
    id_fields = [f for f in features.schema.fields if f.name in id_cols]
    id_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in id_fields)
    schema = f"{id_ddl}, feature string, value double, phi double"
    keep = id_cols + names

    def explain(batches):
        for pdf in batches:
            for start in range(0, len(pdf), ROW_BLOCK):
                part = pdf.iloc[start:start + ROW_BLOCK]
                x = part[names].to_numpy(dtype=float)
                phi = shap_values(x, paths)
                k = len(names)
                out = {c: np.repeat(part[c].to_numpy(), k) for c in id_cols}
                out["feature"] = np.tile(np.array(names, dtype=object), len(part))
                out["value"] = x.reshape(-1)
                out["phi"] = phi.reshape(-1)
                yield pd.DataFrame(out)

    return features.select(*keep).mapInPandas(explain, schema)


def attribution_ranking(attributions: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k features with the largest mean absolute attribution."""
    ranked = (attributions.groupBy("feature")
              .agg(F.avg(F.abs("phi")).alias("mean_abs_phi"), F.avg("phi").alias("mean_phi")))
    return ranked.orderBy(F.desc("mean_abs_phi"), "feature").limit(k)


def explain_model(nodes: DataFrame, rounds: int, params: TreeParams = TreeParams()) -> LeafPaths:
    """The leaf games of one model; its size is bounded by its parameters."""
    bound = (rounds + 1) * (2 ** (params.depth + 1) - 1)
    columns = ("tree", "node", "left", "right", "feature", "threshold", "value", "count")
    return leaf_paths(nodes.select(*columns).limit(bound + 1).collect(), len(FEATURE_COLUMNS), bound)


def revenue_attributions(fitted: Forecasters) -> tuple[DataFrame, float]:
    """Attributions of the whole-window revenue tree model, in money, and
    the model's expected value in money."""
    paths = explain_model(fitted.nodes().where("target = 'revenue'"), fitted.final_rounds(), fitted.trees)
    rows = fold_features(whole_window(fitted.series)).where("target = 'revenue' and y is not null")
    return attribution_frame(rows, paths, ["date"]), paths.expected_value()


# --- jobs -----------------------------------------------------------------

def feature_attributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_attributions(shop_forecasters(spark, data_dir))[0]


def attribution_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution_ranking(feature_attributions_job(spark, data_dir))


def split_importance_job(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Split counts of the revenue and cogs models side by side, top k by
    revenue."""
    nodes = shop_forecasters(spark, data_dir).nodes()
    counts = {t: split_counts(nodes.where(F.col("target") == t)) for t in TARGETS}
    out = counts["revenue"].select("feature", "feature_name", F.col("splits").alias("revenue_splits"))
    for t in TARGETS:
        if t != "revenue":
            out = out.join(counts[t].select("feature", F.col("splits").alias(f"{t}_splits")), "feature")
    return (out.orderBy(F.desc("revenue_splits"), "feature").limit(k)
            .select("feature_name", *[f"{t}_splits" for t in TARGETS]))
