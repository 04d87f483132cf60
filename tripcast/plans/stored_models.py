"""Fitted tree ensembles kept as tables of nodes: storing, forecasting from them, explaining them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import tree_ensembles as T
from tripcast.operators.tree_shapley import explain
from tripcast.plans.learned import BOOSTED, FOREST, GBT_NAME, RF_NAME, model_input, top_shap_features
from tripcast.plans.modelling import FEATURE_NAMES, KEYS, Run
from tripcast.plans.workspace import cut_lineage, job_dir

NODE_COLUMNS = ["PUBorough", "model", "tree", "node", "feature", "threshold", "left_node", "right_node", "value", "n_rows"]


def readable_nodes(nodes: DataFrame, model: str, names: list[str]) -> DataFrame:
    """Nodes with feature names; what does not apply to a leaf or an inner node is null."""
    inner = F.col("feature") >= 0
    return nodes.select(
        "PUBorough", F.lit(model).alias("model"), "tree", "node",
        F.get(F.array(*map(F.lit, names)), F.when(inner, F.col("feature"))).alias("feature"),
        *[F.when(inner, F.col(c)).alias(c) for c in ("threshold", "left_node", "right_node")],
        F.when(~inner, F.col("value")).alias("value"), "n_rows")


def stored_nodes(spark: SparkSession, path: str, model: str, names: list[str]) -> DataFrame:
    """The nodes of one model from a stored table, as the tree operators take them."""
    place = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col("feature")) - 1, F.lit(-1))
    return spark.read.parquet(path).where(F.col("model") == model).select(
        *KEYS, "tree", "node", place.cast("int").alias("feature"), "threshold", F.coalesce("left_node", F.lit(-1)).alias("left_node"),
        F.coalesce("right_node", F.lit(-1)).alias("right_node"), F.coalesce("value", F.lit(0.0)).alias("value"), "n_rows", F.lit(0.0).alias("gain"))


def forecast_from_store(spark: SparkSession, path: str, data: DataFrame, names: list[str] = FEATURE_NAMES) -> DataFrame:
    """Forecasts of the stored forests and boosted trees for every row of data, without fitting."""
    return (T.tree_forecast(data, stored_nodes(spark, path, RF_NAME, names), KEYS, RF_NAME, mean=True)
            .unionByName(T.tree_forecast(data, stored_nodes(spark, path, GBT_NAME, names), KEYS, GBT_NAME, mean=False)))


def store_tree_models(data: DataFrame, path: str, names: list[str] = FEATURE_NAMES, forest: dict = FOREST, boosted: dict = BOOSTED) -> None:
    """Fit every borough's random forest and boosted trees and store their nodes at path."""
    (readable_nodes(T.forest_nodes(data, KEYS, **forest), RF_NAME, names)
     .unionByName(readable_nodes(T.boosted_nodes(data, KEYS, **boosted), GBT_NAME, names))
     .select(*NODE_COLUMNS).write.parquet(path))


def stored_tree_models(spark: SparkSession, root: str) -> DataFrame:
    """Store each borough's fitted tree ensembles, forecast the test hours from the stored
    table, and return that table.

    The forecasts are written next to the models.
    """
    data = model_input(Run(spark, root))
    base = job_dir(spark, "tree_ensembles")
    path = os.path.join(base, "nodes")
    store_tree_models(data, path)
    forecast_from_store(spark, path, data.where("split = 'test'")).write.parquet(os.path.join(base, "test_forecasts"))
    return spark.read.parquet(path)


def boosted_shap_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Contribution of every feature to each train hour's boosted-tree forecast.

    The ten features with the largest mean absolute contribution to each borough are
    stored as a table of their own.
    """
    data = model_input(Run(spark, root))
    nodes = cut_lineage(T.boosted_nodes(data, KEYS, **BOOSTED))
    base = job_dir(spark, "boosted_explanations")
    phi = explain(data.where("split = 'train'"), nodes, KEYS, FEATURE_NAMES)
    phi.write.parquet(os.path.join(base, "contributions"))
    phi = spark.read.schema(phi.schema).parquet(os.path.join(base, "contributions"))
    top_shap_features(phi).write.parquet(os.path.join(base, "top_features"))
    return phi
