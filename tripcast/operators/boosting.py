"""Histogram gradient boosting of regression trees on Spark.

Two tree shapes share one engine:

* ``symmetric=False``: every node picks its own split. Numeric features split
  on a bin threshold, categorical features on a set of levels (levels are
  ordered by mean residual, which finds the best set for squared error), and
  missing numbers go to the side chosen by gain.
* ``symmetric=True``: all nodes of a level share one split (oblivious trees),
  with an L2 penalty on leaf values; missing numbers sort below every value.

The model starts from the train mean; each round fits a tree to the current
residuals and adds it scaled by the learning rate.

Distributed plan. Features are binned once (quantile borders from
``approxQuantile``; categorical indexes are their own bins). Rows with equal
(model, bins) are merged into one state row holding their count and label
sum; for squared error this is exact, and it bounds the state by the number of
distinct bin vectors however many rows the table has. Several models (for
example the five cross-validation fits and the final fit) are trained in
lockstep: a row enters each model it trains. The state is cached as NumPy
blocks, in which several features share one integer column; every tree level is
one job in which each partition counts its residual sums per (model, node,
feature, bin) with ``np.bincount``. Only the sums of these histograms (models x
nodes x features x bins) reach the driver, which picks the splits and ships them
back in the task closures. A reliable checkpoint every few rounds cuts the lineage.
Scoring looks rows up in tables that add up the leaves of all trees.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

NULL_BIN = -1


@dataclass(frozen=True)
class BoostParams:
    rounds: int = 100
    depth: int = 3
    learning_rate: float = 0.05
    l2: float = 0.0
    min_rows: int = 1
    symmetric: bool = False


@dataclass
class FeatureBins:
    """How each feature maps to bins: numeric borders or categorical level count."""

    names: list[str]
    categorical: list[bool]
    borders: list[list[float]]  # numeric: sorted borders; bin = number of borders < x
    n_levels: list[int]         # categorical: index range 0..n_levels

    def n_bins(self, j: int) -> int:
        return self.n_levels[j] + 1 if self.categorical[j] else len(self.borders[j]) + 1

    def binned(self, df: DataFrame, out: str = "_bins") -> DataFrame:
        """Add ``out``: the array of bins of every feature (null -> NULL_BIN).

        Numeric bins come from a ``Bucketizer`` (a binary search on the JVM):
        bin = number of borders <= x.
        """
        numeric = [j for j in range(len(self.names)) if not self.categorical[j]]
        tmp = [f"_num{j}" for j in numeric]
        work = df
        if numeric:
            work = work.select("*", *[F.coalesce(F.col(self.names[j]).cast("double"),
                                                 F.lit(float("nan"))).alias(f"_in{j}") for j in numeric])
            bucketizer = Bucketizer(
                splitsArray=[[-float("inf")] + self.borders[j] + [float("inf")] for j in numeric],
                inputCols=[f"_in{j}" for j in numeric], outputCols=tmp, handleInvalid="keep")
            work = bucketizer.transform(work)
        cols = []
        for j in range(len(self.names)):
            if self.categorical[j]:
                c = F.col(self.names[j]).cast("double")
                cols.append(F.when(c.isNull() | F.isnan(c), F.lit(NULL_BIN)).otherwise(c.cast("int")))
            else:
                b = F.col(f"_num{j}")
                cols.append(F.when(b >= len(self.borders[j]) + 1, F.lit(NULL_BIN))
                            .otherwise(b.cast("int")))
        extra = [f"_in{j}" for j in numeric] + tmp
        return work.withColumn(out, F.array(*cols)).drop(*extra)

    def to_json(self) -> dict:
        return {"names": self.names, "categorical": self.categorical, "borders": self.borders,
                "n_levels": self.n_levels}


MAX_BINS = 62  # quantile bins of a numeric feature; a category has a bin per level


def fit_bins(train: DataFrame, names: list[str], categorical: list[bool], max_bins: int = MAX_BINS,
             n_levels: list[int] | None = None,
             borders_of: dict[str, list[float]] | None = None) -> FeatureBins:
    """Borders of the numeric features: those of ``borders_of``, else quantiles from one pass."""
    known = borders_of or {}
    numeric = [n for n, c in zip(names, categorical) if not c and n not in known]
    probs = [i / max_bins for i in range(1, max_bins)]
    quantiles = train.approxQuantile(numeric, probs, 1.0 / (4 * max_bins)) if numeric else []
    by_name = {**known, **dict(zip(numeric, quantiles))}
    borders, levels = [], []
    for j, n in enumerate(names):
        if categorical[j]:
            borders.append([])
            levels.append(int(n_levels[j]) if n_levels else 0)
        else:
            qs = sorted(set(float(q) for q in by_name[n]))
            borders.append(qs)
            levels.append(0)
    return FeatureBins(list(names), list(categorical), borders, levels)


@dataclass
class Split:
    feature: int
    right_bins: list[int]  # bins (possibly NULL_BIN) that go to the right child


@dataclass
class Tree:
    """Complete binary tree in level order: ``splits[level][node]`` and leaf ``values``."""

    splits: list[list[Split | None]]
    values: list[float]            # already scaled by the learning rate
    covers: list[list[float]]      # row counts per level (including leaves as the last level)
    gains: list[list[float]] = field(default_factory=list)  # loss reduction of each split


@dataclass
class BoostedModel:
    base: float
    trees: list[Tree]
    bins: FeatureBins
    params: BoostParams
    feature_names: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({
            "base": self.base, "params": self.params.__dict__, "bins": self.bins.to_json(),
            "feature_names": self.feature_names,
            "trees": [{"splits": [[None if s is None else [s.feature, s.right_bins] for s in lvl]
                                   for lvl in t.splits],
                       "values": t.values, "covers": t.covers, "gains": t.gains}
                      for t in self.trees]})

    @staticmethod
    def from_json(text: str) -> "BoostedModel":
        d = json.loads(text)
        bins = FeatureBins(**d["bins"])
        trees = [Tree([[None if s is None else Split(s[0], s[1]) for s in lvl] for lvl in t["splits"]],
                      t["values"], t["covers"], t.get("gains", [])) for t in d["trees"]]
        return BoostedModel(d["base"], trees, bins, BoostParams(**d["params"]), d["feature_names"])

    def prefix(self, rounds: int) -> "BoostedModel":
        return BoostedModel(self.base, self.trees[:rounds], self.bins, self.params, self.feature_names)


# ---------------------------------------------------------------- split search on the histogram

def _score(g, n, l2):
    return np.where(n > 0, g * g / (n + l2 + 1e-300), 0.0)


def _best_numeric(gh, nh, gnull, nnull, l2, min_rows, null_choice):
    """Best threshold over ordered bins; returns (gain, threshold, null_right)."""
    G, N = gh.sum() + gnull, nh.sum() + nnull
    parent = G * G / (N + l2) if N > 0 else 0.0
    cg, cn = np.cumsum(gh)[:-1], np.cumsum(nh)[:-1]
    best = (-np.inf, None, False)
    options = [False, True] if null_choice else [False]
    for null_right in options:
        gl = cg + (0.0 if null_right else gnull)
        nl = cn + (0.0 if null_right else nnull)
        gr, nr = G - gl, N - nl
        ok = (nl >= min_rows) & (nr >= min_rows)
        if not ok.any():
            continue
        gain = np.where(ok, _score(gl, nl, l2) + _score(gr, nr, l2) - parent, -np.inf)
        t = int(np.argmax(gain))
        if gain[t] > best[0]:
            best = (float(gain[t]), t, null_right)
    return best


def _best_for_node(g, n, bins: FeatureBins, l2, min_rows):
    """g, n: arrays [feature, bin+1] where column 0 is the null bin."""
    best = (-np.inf, None)
    for j in range(len(bins.names)):
        gh, nh = g[j, 1:bins.n_bins(j) + 1], n[j, 1:bins.n_bins(j) + 1]
        gnull, nnull = g[j, 0], n[j, 0]
        if bins.categorical[j]:
            present = np.where(nh > 0)[0]
            order = present[np.argsort(gh[present] / nh[present], kind="stable")]
            gain, t, null_right = _best_numeric(gh[order], nh[order], gnull, nnull, l2, min_rows, True)
            if t is not None and gain > best[0]:
                right = [int(b) for b in order[t + 1:]] + ([NULL_BIN] if null_right else [])
                best = (gain, Split(j, right))
        else:
            gain, t, null_right = _best_numeric(gh, nh, gnull, nnull, l2, min_rows, True)
            if t is not None and gain > best[0]:
                right = list(range(t + 1, bins.n_bins(j))) + ([NULL_BIN] if null_right else [])
                best = (gain, Split(j, right))
    return best


def _best_symmetric(g, n, bins: FeatureBins, l2, min_rows):
    """g, n: arrays [node, feature, bin+1]; one numeric threshold shared by all nodes.

    Missing values sort below every value: the null bin is the lowest position,
    so it can be cut off from the smallest values but never goes right.
    """
    best = (-np.inf, None)
    for j in range(len(bins.names)):
        k = bins.n_bins(j)
        gh = g[:, j, :k + 1]   # position 0 is the null bin, then bins 0..k-1
        nh = n[:, j, :k + 1]
        G, N = gh.sum(axis=1, keepdims=True), nh.sum(axis=1, keepdims=True)
        gl, nl = np.cumsum(gh, axis=1)[:, :-1], np.cumsum(nh, axis=1)[:, :-1]
        gr, nr = G - gl, N - nl
        gain = (_score(gl, nl, l2) + _score(gr, nr, l2)).sum(axis=0) - _score(G, N, l2).sum()
        moves = ((nl >= min_rows) & (nr >= min_rows)).any(axis=0)
        gain = np.where(moves, gain, -np.inf)
        p = int(np.argmax(gain))
        if gain[p] > best[0]:
            best = (float(gain[p]), Split(j, list(range(p, k))))
    return best


# ---------------------------------------------------------------- training loop

def split_arrays(table: dict[int, Split | None], size: int,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature per slot (-1: no split), and whether each bin goes right; column 0 is the null bin."""
    feat, right = np.full(size, -1, dtype=np.int64), np.zeros((size, width), dtype=bool)
    for slot, sp in table.items():
        if sp is not None:
            feat[slot] = sp.feature
            right[slot, np.array(sp.right_bins, dtype=np.int64) - NULL_BIN] = True
    return feat, right


def train_lockstep(rows: DataFrame, bins: FeatureBins, params: list[BoostParams],
                   label: str = "label", checkpoint_every: int = 25,
                   on_round=None) -> list[BoostedModel]:
    """Train one model per entry of ``params``; ``rows`` carries ``model_id`` (0-based).

    A row that trains several models appears once per model. Returns the models
    in ``params`` order.
    """
    packing = _Packing(bins)
    return _boost(_initial_state(rows, bins, packing, label), bins, packing, params, checkpoint_every,
                  on_round)


#: Values that a packed column may take. Its histogram then stays in a core's cache.
PACKED_VALUES = 4096
BLOCK_ROWS = 1 << 17
TASK_ROWS = 1 << 18


class _Packing:
    """Several features share one integer column, so that one count serves them all.

    The histogram of each feature is a marginal sum of the histogram of its column.
    """

    def __init__(self, bins: FeatureBins):
        self.columns: list[list[int]] = []
        self.sizes: list[int] = []
        self.widths = [bins.n_bins(j) + 1 for j in range(len(bins.names))]  # with the null bin
        for j in sorted(range(len(self.widths)), key=lambda j: -self.widths[j]):
            fits = [c for c, size in enumerate(self.sizes) if size * self.widths[j] <= PACKED_VALUES]
            if fits:
                self.columns[fits[0]].append(j)
                self.sizes[fits[0]] *= self.widths[j]
            else:
                self.columns.append([j])
                self.sizes.append(self.widths[j])

    def packed(self, c: int):
        """Column ``c`` as an expression over the array of bins."""
        out = F.lit(0)
        for j in self.columns[c]:
            out = out * self.widths[j] + F.col("_bins")[j] - NULL_BIN
        return out.cast("int")

    def column_of(self, feature: int) -> int:
        return next(c for c, own in enumerate(self.columns) if feature in own)

    def goes_right(self, split: Split) -> np.ndarray:
        """Whether each value of the split feature's column goes to the right child."""
        own = self.columns[self.column_of(split.feature)]
        side = np.zeros(self.widths[split.feature], dtype=bool)
        side[np.array(split.right_bins, dtype=np.int64) - NULL_BIN] = True
        shape = [self.widths[j] if j == split.feature else 1 for j in own]
        return np.broadcast_to(side.reshape(shape), [self.widths[j] for j in own]).ravel()

    def by_feature(self, columns: list[np.ndarray], nodes: int) -> np.ndarray:
        """Histograms of the columns as one array [node, feature, bin]."""
        out = np.zeros((nodes, len(self.widths), max(self.widths)))
        for own, counts in zip(self.columns, columns):
            cube = counts.reshape(nodes, *[self.widths[j] for j in own])
            for axis, j in enumerate(own, 1):
                others = tuple(i for i in range(1, len(own) + 1) if i != axis)
                out[:, j, :self.widths[j]] = cube.sum(axis=others)
        return out


def _initial_state(rows: DataFrame, bins: FeatureBins, packing: _Packing, label: str) -> DataFrame:
    """Rows with equal (model, bins) merged into one row with their count and label sum."""
    columns = [f"_c{c}" for c in range(len(packing.columns))]
    binned = bins.binned(rows).select("model_id", F.col(label).cast("double").alias("_y"),
                                      *[packing.packed(c).alias(n) for c, n in enumerate(columns)])
    return (binned.groupBy("model_id", *columns)
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_sy")))


@dataclass
class _Block:
    """Training rows of one model: packed bins, row counts and residual sums."""

    model: int
    columns: list[np.ndarray]
    n: np.ndarray
    residual: np.ndarray


def _blocks(state: DataFrame, sizes: list[int], base: list[float]):
    """The state as an RDD of blocks."""
    kinds = [np.int16 if size <= 1 << 15 else np.int32 for size in sizes]

    def block(model, parts):
        *columns, n, sums = (np.concatenate(p) for p in zip(*parts))
        return {"model": model, "n": n.tobytes(), "residual": (sums - n * base[model]).tobytes(),
                "columns": [c.astype(k).tobytes() for c, k in zip(columns, kinds)]}

    def convert(batches):
        waiting: dict[int, list] = {}
        for batch in batches:
            model, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for m in np.unique(model).tolist():
                parts = waiting.setdefault(m, [])
                parts.append([v[model == m] for v in values])
                if sum(len(p[0]) for p in parts) >= BLOCK_ROWS:
                    yield pa.RecordBatch.from_pylist([block(m, waiting.pop(m))], schema)
        for m, parts in waiting.items():
            yield pa.RecordBatch.from_pylist([block(m, parts)], schema)

    schema = pa.schema({"model": pa.int32(), "columns": pa.list_(pa.binary()), "n": pa.binary(),
                        "residual": pa.binary()})
    columns = [f"_c{c}" for c in range(len(sizes))]
    return (state.select("model_id", *columns, "_n", "_sy")
            .mapInArrow(convert, "model int, columns array<binary>, n binary, residual binary")
            .rdd.map(lambda r: _Block(r[0], [np.frombuffer(c, k) for c, k in zip(r[1], kinds)],
                                      np.frombuffer(r[2], np.int64), np.frombuffer(r[3], float))))


def _leaves(block: _Block, levels: list[list[Split | None]], packing: _Packing) -> np.ndarray:
    """Node of every row after the given levels of splits."""
    node = np.zeros(len(block.n), dtype=np.int64)
    for level in levels:
        right = np.zeros(len(node), dtype=bool)
        if level[0] is not None and all(split is level[0] for split in level):
            right = packing.goes_right(level[0])[block.columns[packing.column_of(level[0].feature)]]
        else:
            for k, split in enumerate(level):
                if split is not None:
                    own = np.flatnonzero(node == k)
                    values = block.columns[packing.column_of(split.feature)][own]
                    right[own] = packing.goes_right(split)[values]
        node = 2 * node + right
    return node


def _histogram(block: _Block, levels: dict[int, list], packing: _Packing) -> dict[int, np.ndarray]:
    """Residual sums and row counts per node, feature and bin, if the block's model still grows."""
    if block.model not in levels:
        return {}
    own = levels[block.model]
    nodes, n = 1 << len(own), block.n.astype(float)
    node = _leaves(block, own, packing) if own else None
    sums, counts = [], []
    for column, size in zip(block.columns, packing.sizes):
        place = column.astype(np.int64) if node is None else node * size + column
        sums.append(np.bincount(place, block.residual, nodes * size))
        counts.append(np.bincount(place, n, nodes * size))
    return {block.model: np.stack([packing.by_feature(v, nodes) for v in (sums, counts)])}


def _add(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {**a, **b, **{m: a[m] + b[m] for m in a.keys() & b.keys()}}


def _boost(state: DataFrame, bins: FeatureBins, packing: _Packing, params: list[BoostParams],
           checkpoint_every: int, on_round) -> list[BoostedModel]:
    """Level-wise training over cached NumPy blocks of the state.

    Every level is one job: each partition sums its residuals with ``np.bincount`` and the driver
    gets the sum of the partition histograms, over a second stage only if there are many. Blocks
    carry the current residuals; each round maps them to new cached blocks, and a reliable
    checkpoint every few rounds cuts the lineage.
    """
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    sums = {r["model_id"]: r for r in state.groupBy("model_id").agg(
        F.sum("_n").alias("n"), F.sum("_sy").alias("sy"), F.count(F.lit(1)).alias("size")).collect()}
    base = [sums[i]["sy"] / sums[i]["n"] for i in range(len(params))]
    # Small states take few tasks, as a level then lasts no longer than the start of its tasks.
    tasks = min(state.sparkSession.sparkContext.defaultParallelism,
                1 + sum(r["size"] for r in sums.values()) // TASK_ROWS)
    blocks = _blocks(state.repartition(tasks), packing.sizes, base).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    state.unpersist()
    models = [BoostedModel(base[i], [], bins, p) for i, p in enumerate(params)]
    previous = None
    depth = 1 if blocks.getNumPartitions() <= 64 else 2
    for r in range(max(p.rounds for p in params)):
        trees = {i: Tree([], [], [], []) for i, p in enumerate(params) if r < p.rounds}
        levels: dict[int, list] = {i: [] for i in trees}
        for d in range(max(params[i].depth for i in trees)):
            growing = {i: own for i, own in levels.items() if d < params[i].depth}
            found = blocks.map(lambda b, growing=growing: _histogram(b, growing, packing)) \
                .treeReduce(_add, depth=depth)
            for i in growing:
                level = grow_level(trees[i], *found[i], bins, params[i])
                levels[i] = levels[i] + [level]
        for i, tree in trees.items():
            models[i].trees.append(tree)

        def step(b, levels=levels, values={i: np.asarray(t.values) for i, t in trees.items()}):
            if b.model not in levels:
                return b
            change = values[b.model][_leaves(b, levels[b.model], packing)]
            return _Block(b.model, b.columns, b.n, b.residual - b.n * change)

        nxt = blocks.map(step).persist(StorageLevel.MEMORY_AND_DISK)
        if (r + 1) % checkpoint_every == 0:
            nxt.checkpoint()
            nxt.count()
        if previous is not None:
            previous.unpersist()
        previous, blocks = blocks, nxt
        if on_round is not None:
            on_round(r, models)
    for rdd in (previous, blocks):
        if rdd is not None:
            rdd.unpersist()
    return models


def grow_level(tree: Tree, sums: np.ndarray, counts: np.ndarray, bins: FeatureBins,
               p: BoostParams) -> list[Split | None]:
    """Add the next level to ``tree``, from residual sums and row counts [node, feature, bin]."""
    nodes = len(sums)
    tree.covers.append([float(x) for x in counts[:, 0, :].sum(axis=1)])
    if p.symmetric:
        gain, split = _best_symmetric(sums, counts, bins, p.l2, p.min_rows)
        level = [split] * nodes
        gains = [gain if split is not None else 0.0] * nodes
    else:
        best = [_best_for_node(g, n, bins, p.l2, p.min_rows) for g, n in zip(sums, counts)]
        level = [sp for _, sp in best]
        gains = [g if sp is not None else 0.0 for g, sp in best]
    tree.splits.append(level)
    tree.gains.append([float(x) for x in gains])
    if len(tree.splits) == p.depth:
        _leaf_values(tree, sums, counts, p)
    return level


def _leaf_values(tree: Tree, g_all, n_all, p: BoostParams) -> None:
    """Leaf sums follow from the last level's histogram and its chosen splits."""
    last = tree.splits[-1]
    values, covers = [], []
    for k, s in enumerate(last):
        g_node, n_node = g_all[k], n_all[k]
        total_g, total_n = g_node[0].sum(), n_node[0].sum()
        if s is None:
            gl, nl, gr, nr = total_g, total_n, 0.0, 0.0
        else:
            j = s.feature
            mask = np.zeros(g_node.shape[1], dtype=bool)
            for b in s.right_bins:
                mask[b + 1] = True
            gr, nr = g_node[j][mask].sum(), n_node[j][mask].sum()
            gl, nl = total_g - gr, total_n - nr
        for gs, ns in ((gl, nl), (gr, nr)):
            values.append(p.learning_rate * gs / (ns + p.l2) if ns + p.l2 > 0 else 0.0)
            covers.append(float(ns))
    tree.values = values
    tree.covers.append(covers)


# ---------------------------------------------------------------- scoring

class BinTables:
    """A sum over tree leaves as tables over feature bins.

    A leaf depends only on the few features along its path. All leaves with the same features add up to one
    table, so the time for a row follows from the number of feature sets and not from the number of trees.
    """

    def __init__(self, widths: list[int], values: int = 0):
        self.widths = widths  # places per feature: the null bin, the known bins and one for unknown levels
        self.values = values  # numbers per place: 0 for a plain number, else one for each feature of the set
        self.tables: dict[tuple[int, ...], np.ndarray] = {}

    def table(self, features: tuple[int, ...]) -> np.ndarray:
        if features not in self.tables:
            shape = [self.widths[j] for j in features] + [len(features)] * bool(self.values)
            self.tables[features] = np.zeros(shape)
        return self.tables[features]

    def places(self, bins: np.ndarray) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
        """For every set of features, what its table holds for each row of ``bins``."""
        columns = [np.clip(bins[:, j] - NULL_BIN, 0, w - 1) for j, w in enumerate(self.widths)]
        for features, table in self.tables.items():
            place = np.zeros(len(bins), dtype=np.int64)
            for j in features:
                place = place * self.widths[j] + columns[j]
            yield features, table.reshape(-1, *table.shape[len(features):])[place]


def table_widths(bins: FeatureBins) -> list[int]:
    return [bins.n_bins(j) + 2 for j in range(len(bins.names))]


def _leaf_paths(tree: Tree) -> Iterator[tuple[float, list[tuple[Split, int]]]]:
    """Value and splits of every leaf; a node without a split sends all rows to the left."""
    depth = len(tree.splits)
    for leaf, value in enumerate(tree.values):
        path = [(tree.splits[d][leaf >> (depth - d)], leaf >> (depth - d - 1) & 1) for d in range(depth)]
        if all(split or not side for split, side in path):
            yield value, [(split, side) for split, side in path if split]


def prediction_tables(model: BoostedModel) -> BinTables:
    out = BinTables(table_widths(model.bins))
    for tree in model.trees:
        for value, path in _leaf_paths(tree):
            kept: dict[int, np.ndarray] = {}
            for split, side in path:
                right = np.zeros(out.widths[split.feature], dtype=bool)
                right[np.array(split.right_bins, dtype=np.int64) - NULL_BIN] = True
                kept[split.feature] = kept.get(split.feature, True) & (right if side else ~right)
            features = tuple(sorted(kept))
            out.table(features)[np.ix_(*[kept[j] for j in features])] += value
    return out


def score(model: BoostedModel, df: DataFrame, out: str = "y_pred") -> DataFrame:
    """Add the prediction, from tables over the bins that the JVM finds (``Bucketizer``)."""
    tables, base, width = prediction_tables(model), model.base, len(model.bins.names)

    @F.arrow_udf("double")
    def predict(bins: pa.Array) -> pa.Array:
        total = np.full(len(bins), base)
        for _, values in tables.places(bins.flatten().to_numpy().reshape(-1, width)):
            total += values
        return pa.array(total)

    return model.bins.binned(df).withColumn(out, predict("_bins")).drop("_bins")


# ---------------------------------------------------------------- importances

def mean_split_gain(model: BoostedModel) -> list[float]:
    """Mean loss reduction per split on each feature, normalised to sum 1."""
    total = np.zeros(len(model.bins.names))
    count = np.zeros(len(model.bins.names))
    for tree in model.trees:
        for level, gains in zip(tree.splits, tree.gains):
            seen = set()
            for sp, g in zip(level, gains):
                if sp is None or (model.params.symmetric and id(sp) in seen):
                    continue
                seen.add(id(sp))
                total[sp.feature] += g
                count[sp.feature] += 1
    mean = np.where(count > 0, total / np.maximum(count, 1), 0.0)
    return list(mean / mean.sum()) if mean.sum() > 0 else list(mean)


def prediction_value_change(model: BoostedModel) -> list[float]:
    """Cover-weighted squared change of the mean prediction at each split, summing to 100."""
    out = np.zeros(len(model.bins.names))
    for tree in model.trees:
        depth = len(tree.splits)
        leaf_cover = np.array(tree.covers[depth], dtype=float)
        leaf_value = np.array(tree.values, dtype=float)
        for d in range(depth):
            width = 1 << (depth - d)
            for k, sp in enumerate(tree.splits[d]):
                if sp is None:
                    continue
                block = slice(k * width, (k + 1) * width)
                c, v = leaf_cover[block], leaf_value[block]
                if c.sum() == 0:
                    continue
                mean = (c * v).sum() / c.sum()
                half = width // 2
                for part in (slice(0, half), slice(half, width)):
                    cp = c[part]
                    if cp.sum() > 0:
                        out[sp.feature] += cp.sum() * ((cp * v[part]).sum() / cp.sum() - mean) ** 2
    return list(100 * out / out.sum()) if out.sum() > 0 else list(out)
