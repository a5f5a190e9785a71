"""One-parameter sweeps of boosted trees over a table of weighted cells.

All rows with equal feature bins make one cell, which keeps their number and the sums of their
targets and squared targets; squared errors of any model follow from these exactly. The number of
cells is bounded by the bins and levels, not by the rows, so every task gets all cells and trains one
setting. Settings thus train side by side, without a Spark job per tree level.

A tree level counts only the smaller child of each split node; its sibling is what remains of the
parent's histogram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.operators import boosting as B

MOST_CELLS = 2_000_000


def bins_per_number(levels: list[int], numbers: int) -> int:
    """How many bins each number can have so that there are at most ``MOST_CELLS`` cells."""
    # A missing value has a bin of its own, and so has a level that training never saw.
    bins = int((MOST_CELLS / prod(n + 2 for n in levels)) ** (1 / numbers)) - 1
    if bins < 2:
        raise ValueError("the categories have too many levels for a sweep")
    return min(bins, B.MAX_BINS)


@dataclass
class Cells:
    """Bins of every cell (0: missing), and count, sum and squared sum of targets in both sets."""

    bins: np.ndarray
    train: np.ndarray
    test: np.ndarray


def collect_cells(rows: DataFrame, bins: B.FeatureBins, label: str) -> Cells:
    """Merge rows with a ``dataset`` of train or test into cells."""
    y = F.col(label).cast("double")
    sums = [F.sum(F.when(F.col("dataset") == s, v).otherwise(0.0)).alias(f"{s}{i}")
            for s in ("train", "test") for i, v in enumerate((F.lit(1.0), y, y * y))]
    cells = bins.binned(rows).groupBy("_bins").agg(*sums).toPandas()
    return Cells(np.stack(cells["_bins"]).astype(np.int64) - B.NULL_BIN,
                 *(cells[[f"{s}{i}" for i in range(3)]].to_numpy() for s in ("train", "test")))


def _rmse(sums: np.ndarray, predicted: np.ndarray) -> float | None:
    n, y, squares = sums.T
    total = n.sum()
    return float(np.sqrt(max((squares - 2 * predicted * y + predicted ** 2 * n).sum(), 0) / total)) \
        if total else None


class _Histograms:
    """Sums of residuals and rows per node, feature and bin, level by level."""

    def __init__(self, cells: Cells, width: int):
        self.features, self.width = cells.bins.shape[1], width
        self.places = cells.bins + np.arange(self.features) * width
        self.rows = cells.train[:, 0]

    def count(self, node: np.ndarray, residual: np.ndarray, nodes: int, some=slice(None)):
        places = (self.places[some] + node[some, None] * (self.features * self.width)).ravel()
        return [np.bincount(places, np.repeat(v[some], self.features),
                            nodes * self.features * self.width)
                .reshape(nodes, self.features, self.width) for v in (residual, self.rows)]

    def split(self, parents: list[np.ndarray], node: np.ndarray, residual: np.ndarray):
        """Histograms of the children of all ``parents``."""
        count = len(parents[0])
        sizes = np.bincount(node, self.rows, 2 * count).reshape(count, 2)
        smaller = sizes[:, 1] < sizes[:, 0]
        some = np.flatnonzero((node & 1) == smaller[node >> 1])
        counted = self.count(node >> 1, residual, count, some)
        out, pick = [], np.arange(count)
        for parent, small in zip(parents, counted):
            children = np.empty((count, 2, *small.shape[1:]))
            children[pick, smaller.astype(int)] = small
            children[pick, 1 - smaller] = parent - small
            out.append(children.reshape(2 * count, *small.shape[1:]))
        return out


def train(cells: Cells, bins: B.FeatureBins, params: B.BoostParams,
          report: list[int]) -> list[tuple[int, float | None, float | None]]:
    """Boost trees; returns train and test error after each number of rounds in ``report``."""
    width = max(bins.n_bins(j) for j in range(len(bins.names))) + 1
    histograms, cell = _Histograms(cells, width), np.arange(len(cells.bins))
    n, y = cells.train[:, 0], cells.train[:, 1]
    predicted, out = np.full(len(n), y.sum() / n.sum()), []
    for done in range(1, max(report) + 1):
        residual, node, level = y - n * predicted, np.zeros(len(n), np.int64), None
        for depth in range(params.depth):
            level = (histograms.split(level, node, residual) if depth
                     else histograms.count(node, residual, 1))
            sums, rows = level
            if params.symmetric:
                splits = [B._best_symmetric(sums, rows, bins, params.l2, params.min_rows)[1]] * len(sums)
            else:
                splits = [B._best_for_node(g, k, bins, params.l2, params.min_rows)[1]
                          if k[0].sum() >= 2 * params.min_rows else None for g, k in zip(sums, rows)]
            feature, right = B.split_arrays(dict(enumerate(splits)), len(splits), width)
            own = feature[node]
            node = 2 * node + ((own >= 0) & right[node, cells.bins[cell, np.maximum(own, 0)]])
        leaves = 1 << params.depth
        weight = np.bincount(node, n, leaves) + params.l2
        step = np.bincount(node, residual, leaves) / np.where(weight > 0, weight, 1)
        predicted = predicted + params.learning_rate * step[node]
        if done in report:
            out.append((done, _rmse(cells.train, predicted), _rmse(cells.test, predicted)))
    return out


def sweep(rows: DataFrame, bins: B.FeatureBins, label: str, base: B.BoostParams,
          grid: dict[str, tuple[str, list]]) -> DataFrame:
    """``parameter``, ``value``, ``train_rmse`` and ``test_rmse`` for every value of ``grid``.

    ``grid`` names a field of ``BoostParams`` and its values per parameter; the other fields stay as
    in ``base``. All numbers of rounds come from one model.
    """
    settings = []
    for parameter, (field, values) in grid.items():
        if field == "rounds":
            settings.append((parameter, None, base, sorted(map(int, values))))
            continue
        for value in values:
            kind = type(getattr(base, field))
            changed = B.BoostParams(**{**base.__dict__, field: kind(value)})
            settings.append((parameter, float(value), changed, [changed.rounds]))
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(collect_cells(rows, bins, label))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                parameter, value, params, report = settings[number]
                yield pd.DataFrame(
                    [(parameter, float(done) if value is None else value, *errors)
                     for done, *errors in train(shared.value, bins, params, report)],
                    columns=["parameter", "value", "train_rmse", "test_rmse"])

    return spark.range(0, len(settings), 1, len(settings)).mapInPandas(
        run, "parameter string, value double, train_rmse double, test_rmse double")
