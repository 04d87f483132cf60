"""Seeded search over model settings for many series in one job, then the refit of the best.

Each series is cut by time into rows to fit on and rows to validate on. Its trials are
dealt to several groups; a group prepares the rows once for all its trials.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.operators import tree_ensembles as T
from tripcast.operators.series import spread

RIDGE, TREE, BOOSTED = "ridge", "tree", "boosted"
BOOSTED_DEPTH = 5
TRIALS = "trial int, kind string, setting map<string,double>, rounds int, val_rmse double"


def draw_trials(ridge: int = 100, tree: int = 100, boosted: int = 60, rounds: int = 300, seed: int = 42) -> list[tuple[int, str, dict[str, float]]]:
    """(trial, kind, settings): ridge penalties, tree depths and leaf sizes, and boosting rates."""
    rng = np.random.default_rng(seed)
    drawn = [(RIDGE, {"alpha": float(10 ** rng.uniform(-5, 5))}) for _ in range(ridge)]
    drawn += [(TREE, {"depth": float(rng.integers(3, 21)), "min_leaf": float(rng.integers(1, 21))}) for _ in range(tree)]
    drawn += [(BOOSTED, {"rate": float(10 ** rng.uniform(-3, math.log10(0.5))), "rounds": float(rounds)}) for _ in range(boosted)]
    return [(number, kind, setting) for number, (kind, setting) in enumerate(drawn)]


def scaled(x: np.ndarray, by: np.ndarray) -> np.ndarray:
    """x with every column scaled by the mean and deviation that it has in ``by``."""
    deviation = by.std(axis=0)
    return (x - by.mean(axis=0)) / np.where(deviation > 0, deviation, 1.0)


def ridge_forecast(x: np.ndarray, y: np.ndarray, new: np.ndarray, alphas: list[float]) -> Iterator[np.ndarray]:
    """Forecasts of new rows for every penalty, from one set of normal equations."""
    new, x, centre = scaled(new, x), scaled(x, x), y.mean()
    gram, pull = x.T @ x, x.T @ (y - centre)
    for alpha in alphas:
        yield centre + new @ np.linalg.solve(gram + alpha * np.eye(len(gram)), pull)


def _rmse(y: np.ndarray, yhat: np.ndarray) -> float:
    return float(np.sqrt(np.mean((y - yhat) ** 2)))


def _tree_errors(codes: np.ndarray, y: np.ndarray, new: np.ndarray, truth: np.ndarray, trials: list) -> Iterator[tuple[int, int, float]]:
    """(trial, 1, error) of regression trees.

    Trees that differ in depth only agree above the shallower one's leaves, so each leaf
    size is grown once, to its greatest depth.
    """
    for size in sorted({s["min_leaf"] for _, s in trials}):
        own = [(number, int(s["depth"])) for number, s in trials if s["min_leaf"] == size]
        tree, _ = T.grow_tree(codes, y, np.ones(len(y)), max(depth for _, depth in own), int(size))
        for number, depth in own:
            yield number, 1, _rmse(truth, tree.value[tree.leaves(new, depth)])


def _boosted_errors(codes: np.ndarray, edges: list[np.ndarray], y: np.ndarray, new: np.ndarray, truth: np.ndarray,
                    trials: list) -> Iterator[tuple[int, int, float]]:
    """(trial, rounds, error) of boosted trees.

    After an eighth, a quarter and half of the rounds the better half of the trials goes on;
    the others keep the error and the rounds that they have then.
    """
    running = [(number, int(s["rounds"]), T.boosting(codes, edges, y, s["rate"], BOOSTED_DEPTH), np.zeros(len(truth))) for number, s in trials]
    for trial in running:
        trial[3][:] = next(trial[2]).value[0]
    done = 0
    for share in (8, 4, 2, 1):
        scores = []
        for number, rounds, trees, yhat in running:
            for _ in range(rounds // share - done):
                tree = next(trees)
                yhat += tree.value[tree.leaves(new)]
            scores.append((_rmse(truth, yhat), number))
        done = running[0][1] // share if running else 0
        order = [number for _, number in sorted(scores)]
        stay = set(order[:-(-len(order) // 2)] if share > 1 else [])
        yield from ((number, done, error) for error, number in scores if number not in stay)
        running = [trial for trial in running if trial[0] in stay]


def try_settings(data: DataFrame, keys: list[str], trials: list[tuple[int, str, dict[str, float]]], validation_start: str, parts: int = 6) -> DataFrame:
    """(keys, TRIALS): the validation error of every trial for every series.

    data has keys, timestamp_hour, split, y and fv. Only its train rows count: those from
    ``validation_start`` on validate, and all scaling uses the rows before. All boosted
    trials have the same number of rounds. A series without rows on both sides has no trials.
    """
    settings = {number: (kind, setting) for number, kind, setting in trials}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp_hour")
        x, y = np.vstack(pdf["fv"].to_numpy()).astype(float), pdf["y"].to_numpy(float)
        early, part = (pdf["timestamp_hour"] < pd.Timestamp(validation_start)).to_numpy(), int(pdf["part"].iloc[0])
        found: list[tuple[int, int, float]] = []
        if early.any() and not early.all():
            fit, new, y, truth = x[early], x[~early], y[early], y[~early]
            # trials of one leaf size share a tree, so they stay together
            own = {kind: [(n, s) for n, (k, s) in settings.items() if k == kind and (int(s["min_leaf"]) if kind == TREE else n) % parts == part]
                   for kind in (RIDGE, TREE, BOOSTED)}
            found += [(n, 1, _rmse(truth, yhat)) for (n, _), yhat in zip(own[RIDGE], ridge_forecast(fit, y, new, [s["alpha"] for _, s in own[RIDGE]]))]
            edges = T.bin_edges(fit)
            codes = T.bin_codes(fit, edges)
            found += _tree_errors(codes, y, T.bin_codes(new, edges), truth, own[TREE])
            found += _boosted_errors(codes, edges, y, new, truth, own[BOOSTED])
        rows = pd.DataFrame([(n, settings[n][0], settings[n][1], rounds, error) for n, rounds, error in sorted(found)],
                            columns=["trial", "kind", "setting", "rounds", "val_rmse"])
        for place, key in enumerate(keys):
            rows.insert(place, key, pdf[key].iloc[0])
        return rows

    rows = (data.where("split = 'train' and y is not null")
            .select(*keys, "timestamp_hour", F.col("y").cast("double").alias("y"), "fv", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    key_schema = ", ".join(f"`{k}` {data.schema[k].dataType.simpleString()}" for k in keys)
    return spread(rows, [*keys, "part"], T.GROUP_TASKS).groupBy(*keys, "part").applyInPandas(run, f"{key_schema}, {TRIALS}")


def best_settings(tried: DataFrame, keys: list[str]) -> DataFrame:
    """The trial with the least validation error per series and kind; ties go to the first.

    Boosted trials that were stopped before their last round do not count.
    """
    whole = F.coalesce(F.col("rounds") == F.col("setting")["rounds"], F.lit(True))
    best = tried.where(whole).groupBy(*keys, "kind").agg(F.min_by(F.struct("trial", "setting", "val_rmse"), F.struct("val_rmse", "trial")).alias("best"))
    return best.select(*keys, "kind", "best.*")


def refit_forecast(data: DataFrame, keys: list[str], best: DataFrame) -> DataFrame:
    """(keys, timestamp_hour, split, kind, y, yhat): forecasts of all rows of data.

    Each model is fitted with its best settings on all train rows of its series.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp_hour")
        x, y = np.vstack(pdf["fv"].to_numpy()).astype(float), pdf["y"].to_numpy(float)
        train = ((pdf["split"] == "train") & pdf["y"].notna()).to_numpy()
        kind, setting = pdf["kind"].iloc[0], dict(pdf["setting"].iloc[0])
        if kind == RIDGE:
            yhat = next(ridge_forecast(x[train], y[train], x, [setting["alpha"]]))
        elif kind == TREE:
            edges = T.bin_edges(x[train])
            tree, _ = T.grow_tree(T.bin_codes(x[train], edges), y[train], np.ones(train.sum()), int(setting["depth"]), int(setting["min_leaf"]))
            yhat = tree.value[tree.leaves(T.bin_codes(x, edges))]
        else:
            yhat = T.predict(T.boost(x[train], y[train], int(setting["rounds"]), setting["rate"], BOOSTED_DEPTH), x)
        return pdf.assign(yhat=yhat)[[*keys, "timestamp_hour", "split", "kind", "y", "yhat"]]

    rows = data.select(*keys, "timestamp_hour", "split", F.col("y").cast("double").alias("y"), "fv").join(best.select(*keys, "kind", "setting"), keys)
    key_schema = ", ".join(f"`{k}` {data.schema[k].dataType.simpleString()}" for k in keys)
    return spread(rows, [*keys, "kind"], T.GROUP_TASKS).groupBy(*keys, "kind").applyInPandas(run, f"{key_schema}, timestamp_hour timestamp_ntz, split string, kind string, y double, yhat double")
