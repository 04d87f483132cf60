"""Exact Shapley contributions of features to the forecasts of many added-up trees.

The value of a set of features is the forecast when only they are known: a split on
another feature is followed both ways, weighted by the train rows counted in each child.
The work per leaf is polynomial in the number of features on its path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.operators.tree_ensembles import Tree, read_trees


def leaf_paths(tree: Tree) -> Iterator[tuple[int, dict[int, tuple[float, float, float]]]]:
    """(leaf, {feature: (above, up to, share)}) for every leaf.

    A row meets a feature's splits on the path if its value lies above the first and up to
    the second number; ``share`` is the part of the train rows that these splits let through.
    """
    paths = [(0, {})]
    while paths:
        node, path = paths.pop()
        feature = int(tree.feature[node])
        if feature < 0:
            yield node, path
            continue
        above, up_to, share = path.get(feature, (-np.inf, np.inf, 1.0))
        left, right, cut = int(tree.left[node]), int(tree.right[node]), float(tree.threshold[node])
        paths.append((left, {**path, feature: (above, min(up_to, cut), share * tree.n_rows[left] / tree.n_rows[node])}))
        paths.append((right, {**path, feature: (max(above, cut), up_to, share * tree.n_rows[right] / tree.n_rows[node])}))


def leaf_shares(shares: np.ndarray, met: np.ndarray) -> np.ndarray:
    """How much of a leaf's value each feature of its path gets (rows x features).

    ``met`` tells which features let a row through. With z the shares, feature i gets
    (met_i - z_i) times the sum over m of m! (d - m - 1)! / d! times the coefficient of
    x^m in the product of (z_f + met_f x) over all other features f.
    """
    size = len(shares)
    weights = [math.factorial(m) * math.factorial(size - m - 1) / math.factorial(size) for m in range(size)]
    out = np.empty(met.shape)
    for i in range(size):
        product = np.zeros(met.shape)
        product[:, 0] = 1.0
        for f in range(size):
            if f != i:
                longer = product * shares[f]
                longer[:, 1:] += product[:, :-1] * met[:, f:f + 1]
                product = longer
        out[:, i] = (met[:, i] - shares[i]) * (product @ weights)
    return out


def contributions(trees: list[Tree], x: np.ndarray) -> tuple[np.ndarray, float]:
    """Contribution of every feature to every row's forecast, and the expected forecast."""
    phi, base = np.zeros(x.shape), 0.0
    for tree in trees:
        for leaf, path in leaf_paths(tree):
            base += tree.value[leaf] * tree.n_rows[leaf] / tree.n_rows[0]
            if path:
                features, bounds = list(path), np.array(list(path.values()))
                own = x[:, features]
                met = (own > bounds[:, 0]) & (own <= bounds[:, 1])
                # rows that meet the same features get the same shares
                kinds, kind = np.unique(met @ (1 << np.arange(len(features))), return_inverse=True)
                shares = leaf_shares(bounds[:, 2], (kinds[:, None] >> np.arange(len(features)) & 1).astype(float))
                phi[:, features] += tree.value[leaf] * shares[kind]
    return phi, base


def explain(data: DataFrame, nodes: DataFrame, keys: list[str], names: list[str], parts: int = 8) -> DataFrame:
    """(keys, timestamp_hour, feature, phi, base_value) for every row of data and every feature.

    data has keys, timestamp_hour and fv; nodes are those of boosted trees. phi over all
    features plus base_value is the forecast. The rows of a series are dealt to ``parts``
    groups. Series without trees have no rows.
    """

    def run(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        phi, base = np.zeros((len(rows), len(names))), None
        if len(rows) and len(own):
            phi, base = contributions(read_trees(own), np.vstack(rows["fv"].to_numpy()).astype(float))
        rows = rows.assign(phi=list(phi), base_value=base)[[*keys, "timestamp_hour", "phi", "base_value"]]
        return rows if len(own) else rows.iloc[:0]

    dealt = data.select(*keys, "timestamp_hour", "fv", F.pmod(F.hash("timestamp_hour"), F.lit(parts)).alias("part"))
    copied = nodes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    schema = ", ".join(f"`{k}` {data.schema[k].dataType.simpleString()}" for k in keys)
    out = (dealt.groupBy(*keys, "part").cogroup(copied.groupBy(*keys, "part"))
           .applyInPandas(run, f"{schema}, timestamp_hour timestamp_ntz, phi array<double>, base_value double"))
    feature = F.element_at(F.array(*map(F.lit, names)), F.col("position") + 1).alias("feature")
    return (out.select(*keys, "timestamp_hour", F.posexplode("phi").alias("position", "phi"), "base_value")
            .select(*keys, "timestamp_hour", feature, "phi", "base_value"))
