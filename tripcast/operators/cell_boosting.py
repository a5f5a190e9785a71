"""Boosted trees over a table of weighted cells, one task per model.

Rows with equal feature bins make one cell, which keeps their number and the sum of their targets. For
squared error, boosting needs no more than that. The number of cells is bounded by the bins and levels,
not by the rows, so Spark merges the rows and each model then trains in a task of its own, without a Spark
job per tree level. Where bins and levels allow too many cells, ``boosting.train_lockstep`` trains over
distributed rows instead; both pick the same splits.

A model's cells form a matrix: a row for each bin of the feature with the most bins, and a column for each
combination of the other features' bins. A tree node is a set of rows times a set of columns, so its
histogram follows from two products with the matrix, and a tree's step changes whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tripcast.operators import boosting as B

#: A task holds two numbers of eight bytes for each cell of its matrix.
MOST_CELLS = 1 << 24


#: A node's path: for every level the split, as its feature and the bins that go right, and the side taken.
Path = tuple[tuple[tuple[int, ...] | None, int], ...]


class _Matrix:
    """Row counts and residuals of one model's cells, with the histograms of tree nodes."""

    def __init__(self, first: np.ndarray, others: np.ndarray, n: np.ndarray, sums: np.ndarray,
                 widths: list[int], widest: int):
        combined, column = np.unique(others, return_inverse=True)
        self.widths, self.widest = widths, widest
        self.places: dict[int, np.ndarray] = {}  # position of every column in each other feature's bins
        for j in reversed([j for j in range(len(widths)) if j != widest]):
            combined, self.places[j] = np.divmod(combined, widths[j])
        shape = widths[widest], len(combined)
        place, size = first * shape[1] + column, shape[0] * shape[1]
        self.base = sums.sum() / n.sum()
        self.n = np.bincount(place, n, size).reshape(shape)
        self.residual = np.bincount(place, sums - n * self.base, size).reshape(shape)
        self.counted: dict[Path, np.ndarray] = {}  # row counts stay the same in every round
        self.known: dict[tuple, np.ndarray] = {}   # sets and sums of the present round

    def chosen(self, axis: int, path: Path) -> np.ndarray:
        """1 for the matrix rows (axis 0) or columns (axis 1) that a path keeps, else 0."""
        key = "chosen", axis, path
        if key not in self.known:
            if not path:
                self.known[key] = np.ones(self.n.shape[axis])
            else:
                split, side = path[-1]
                right = np.zeros(self.widths[split[0] if split else self.widest])
                if split:
                    right[np.array(split[1:], dtype=np.int64) - B.NULL_BIN] = 1
                if axis:
                    right = right[self.places[split[0]]]
                self.known[key] = self.chosen(axis, path[:-1]) * (right if side else 1 - right)
        return self.known[key]

    def total(self, values: str, axis: int, path: Path) -> np.ndarray:
        """Sums over the matrix rows or columns that a path keeps."""
        key = values, axis, path
        if key not in self.known:
            own, matrix = self.chosen(axis, path), getattr(self, values)
            self.known[key] = matrix @ own if axis else own @ matrix
        return self.known[key]

    def histogram(self, values: str, path: Path) -> np.ndarray:
        """Sums per feature and bin in a node; a right child is what its sibling leaves of the parent."""
        known = self.counted if values == "n" else self.known
        if path in known:
            return known[path]
        if path and path[-1][1]:
            out = self.histogram(values, path[:-1]) - self.histogram(values, (*path[:-1], (path[-1][0], 0)))
        else:
            rows = tuple(p for p in path if not p[0] or p[0][0] == self.widest)
            columns = tuple(p for p in path if p[0] and p[0][0] != self.widest)
            out = np.zeros((len(self.widths), max(self.widths)))
            out[self.widest, :self.widths[self.widest]] = \
                self.chosen(0, rows) * self.total(values, 1, columns)
            sums = self.total(values, 0, rows) * self.chosen(1, columns)
            for j, places in self.places.items():
                out[j, :self.widths[j]] = np.bincount(places, sums, self.widths[j])
        known[path] = out
        return out

    def step(self, values: list[float], leaves: list[Path]) -> None:
        """Take the leaf values off the residuals, and begin a new round."""
        rows, columns = (np.stack([self.chosen(axis, tuple(
            p for p in path if (not p[0] or p[0][0] == self.widest) == (axis == 0))) for path in leaves])
            for axis in (0, 1))
        kinds, kind = np.unique(rows.T, axis=0, return_inverse=True)
        change = (kinds * values) @ columns
        down, across, part = np.zeros(self.n.shape[1]), np.zeros(self.n.shape[0]), np.empty(self.n.shape[1])
        for k, own in enumerate(kind.ravel()):
            residual = self.residual[k]
            residual -= np.multiply(self.n[k], change[own], out=part)
            across[k] = residual.sum()
            down += residual
        self.known = {("residual", 0, ()): down, ("residual", 1, ()): across}


def _train(matrix: _Matrix, bins: B.FeatureBins, params: B.BoostParams) -> B.BoostedModel:
    model = B.BoostedModel(float(matrix.base), [], bins, params)
    for _ in range(params.rounds):
        tree, nodes = B.Tree([], [], [], []), [()]
        for _ in range(params.depth):
            sums, counts = (np.stack([matrix.histogram(v, path) for path in nodes]) for v in ("residual", "n"))
            level = B.grow_level(tree, sums, counts, bins, params)
            nodes = [(*path, (split and (split.feature, *split.right_bins), side))
                     for path, split in zip(nodes, level) for side in (0, 1)]
        matrix.step(tree.values, nodes)
        model.trees.append(tree)
    return model


def train(rows: DataFrame, bins: B.FeatureBins, params: list[B.BoostParams],
          label: str = "label") -> list[B.BoostedModel]:
    """Train one model per entry of ``params``; ``rows`` carries ``model_id`` (0-based).

    A row that trains several models appears once per model.
    """
    widths = [bins.n_bins(j) + 1 for j in range(len(bins.names))]  # with the null bin
    widest = int(np.argmax(widths))
    others = F.lit(0).cast("long")
    for j, width in enumerate(widths):
        if j != widest:
            others = others * width + F.col("_bins")[j] - B.NULL_BIN
    if np.prod(widths, dtype=float) >= 2 ** 63:
        return B.train_lockstep(rows, bins, params, label)
    cells = (bins.binned(rows)
             .select("model_id", (F.col("_bins")[widest] - B.NULL_BIN).alias("first"), others.alias("others"),
                     F.col(label).cast("double").alias("y"))
             .groupBy("model_id", "first", "others").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    columns = cells.groupBy("model_id").agg(F.approx_count_distinct("others").alias("columns"))
    if columns.agg(F.max("columns")).first()[0] * widths[widest] > MOST_CELLS:
        cells.unpersist()
        return B.train_lockstep(rows, bins, params, label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if parts:
            model, *values = (np.concatenate(p) for p in zip(*parts))
            parts.clear()
            number = int(model[0])
            trained = _train(_Matrix(*values, widths, widest), bins, params[number])
            yield pa.RecordBatch.from_pydict({"model_id": [number], "model": [trained.to_json()]})

    found = cells.repartitionById(len(params), F.col("model_id").cast("int")).mapInArrow(
        run, "model_id long, model string").collect()
    cells.unpersist()
    return [B.BoostedModel.from_json(r["model"]) for r in sorted(found, key=lambda r: r["model_id"])]
