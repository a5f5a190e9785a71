"""Random forests of shallow regression trees, as ``pyspark.ml`` stages.

Every tree grows on a bootstrap sample and looks at every feature at each split. Several forests over
overlapping rows, such as those of a cross-validation, grow together: each tree level is one Spark job for
all of them. A task counts rows and targets per tree, node and feature bin with NumPy, Spark adds the counts
up by tree and picks the splits on the executors, and only the splits reach the driver.

How often a tree draws a row follows from a hash of the row, so a forest does not depend on how rows are
partitioned or on the forests that grow beside it. Exact repeats of a row are drawn together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

#: Rows whose quantiles give the candidate thresholds; MLlib's trees take theirs from such a sample too.
BORDER_ROWS = 40_000
PART_ROWS = 1 << 19
CHUNK_ROWS = 1 << 16
#: Values that a packed column may take, so that its histogram stays in a core's cache.
PACKED_VALUES = 4096
#: How often a row is drawn (Poisson with mean 1), by 16 random bits.
DRAWS = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(9)]),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _random_bits(rows: np.ndarray, number: int) -> np.ndarray:
    """Four times 16 random bits per row hash (the mixing steps of SplitMix64)."""
    z = rows + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (z ^ (z >> np.uint64(31))).view(np.uint16).reshape(-1, 4)


def _borders(sample: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Candidate thresholds per feature, halfway between neighbouring quantiles."""
    out = []
    for values in sample.T:
        known = np.sort(values[~np.isnan(values)])
        at = np.linspace(0, len(known) - 1, max_bins).round().astype(int) if len(known) else []
        distinct = np.unique(known[at])
        # A missing value goes right at every threshold; the last one parts it from all others.
        out.append(np.append((distinct[1:] + distinct[:-1]) / 2, known[-1:]))
    return out


class _Packed:
    """Feature bins of one forest's rows; several features share a column, so one count serves them all.

    Features with few bins first merge into one axis over the combinations that occur.
    """

    def __init__(self, bins: list[np.ndarray], widths: list[int]):
        self.widths, self.axes = widths, []  # an axis: its features, and their bins for each of its values
        codes: list[np.ndarray] = []
        few = [j for j, w in enumerate(widths) if w <= 3]
        code, table = None, np.zeros((1, 0), dtype=np.int64)
        own: list[int] = []
        for j in few:
            if code is None:
                code = np.zeros(len(bins[j]), dtype=np.int64)
            merged = code * widths[j] + bins[j]
            found = np.flatnonzero(np.bincount(merged, minlength=len(table) * widths[j]))
            if own and len(found) > PACKED_VALUES:
                self.axes.append((own, table))
                codes.append(code)
                own, table, merged = [], np.zeros((1, 0), dtype=np.int64), bins[j].astype(np.int64)
                found = np.flatnonzero(np.bincount(merged, minlength=widths[j]))
            place = np.zeros(len(table) * widths[j], dtype=np.int64)
            place[found] = np.arange(len(found))
            code, own = place[merged], [*own, j]
            table = np.column_stack([table[found // widths[j]], found % widths[j]])
        if own:
            self.axes.append((own, table))
            codes.append(code)
        for j in range(len(widths)):
            if j not in few:
                self.axes.append(([j], np.arange(widths[j])[:, None]))
                codes.append(bins[j].astype(np.int64))
        self.groups: list[list[int]] = []
        self.sizes: list[int] = []
        for a in sorted(range(len(codes)), key=lambda a: -len(self.axes[a][1])):
            size = len(self.axes[a][1])
            fits = [g for g, s in enumerate(self.sizes) if s * size <= PACKED_VALUES]
            if fits:
                self.groups[fits[0]].append(a)
                self.sizes[fits[0]] *= size
            else:
                self.groups.append([a])
                self.sizes.append(size)
        start = np.cumsum([0, *widths])
        self.places = [np.concatenate([np.arange(start[j], start[j + 1]) for j in own]) for own, _ in self.axes]
        self.marks = [np.column_stack([table[:, f] == b for f, j in enumerate(own) for b in range(widths[j])])
                      .astype(float) if len(table) < widths[own[0]] or len(own) > 1 else None
                      for own, table in self.axes]
        self.columns = []
        for group in self.groups:
            column = codes[group[0]]
            for a in group[1:]:
                column = column * len(self.axes[a][1]) + codes[a]
            self.columns.append(column.astype(np.int32))

    def goes_right(self, nodes: list[tuple[int, int] | None]) -> list[np.ndarray | None]:
        """Per column: whether each of its values goes right, for every node that splits on it."""
        out: list[np.ndarray | None] = [None] * len(self.groups)
        for k, split in enumerate(nodes):
            if split is None:
                continue
            for g, group in enumerate(self.groups):
                for place, a in enumerate(group):
                    if split[0] not in self.axes[a][0]:
                        continue
                    if out[g] is None:
                        out[g] = np.zeros((len(nodes), self.sizes[g]), dtype=bool)
                    own = self.axes[a][1][:, self.axes[a][0].index(split[0])] > split[1]
                    shape = [len(own) if i == place else 1 for i in range(len(group))]
                    out[g][k] = np.broadcast_to(own.reshape(shape), [len(self.axes[b][1]) for b in group]).ravel()
        return [None if side is None else side.ravel() for side in out]

    def by_feature(self, counts: list[np.ndarray], nodes: int) -> np.ndarray:
        """Histograms of the columns as one array [node, bins of all features]."""
        out = np.zeros((nodes, sum(self.widths)))
        for group, values in zip(self.groups, counts):
            cube = values.reshape(nodes, *[len(self.axes[a][1]) for a in group])
            for place, a in enumerate(group, 1):
                own = cube.sum(axis=tuple(i for i in range(1, len(group) + 1) if i != place))
                out[:, self.places[a]] = own if self.marks[a] is None else own @ self.marks[a]
        return out


@dataclass
class _Part:
    """Rows of one partition: hashes, targets, folds and the packed bins of every forest."""

    rows: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    packed: list[_Packed]


def _part(batches: list[tuple], left_out: list[int | None], borders: list[list[np.ndarray]]) -> _Part:
    rows, y, fold, x = (np.concatenate(p) for p in zip(*batches))
    known: dict[tuple[int, bytes], np.ndarray] = {}
    packed = []
    for out, own in zip(left_out, borders):
        bins = []
        for j, border in enumerate(own):
            key = j, border.tobytes()
            if key not in known:
                known[key] = np.searchsorted(border, x[:, j]).astype(np.uint8 if len(border) < 256 else np.int32)
            bins.append(known[key] if out is None else known[key][fold != out])
        packed.append(_Packed(bins, [len(b) + 1 for b in own]))
    return _Part(rows.view(np.uint64), y, fold, packed)


Splits = list[list[tuple[int, int] | None]]  # per level and node: the feature, and its last bin that goes left


def _histograms(part: _Part, left_out: list[int | None], grown: dict[tuple[int, int], Splits],
                trees: int) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Rows and targets per node and feature bin for every tree, as [2, node, bins of all features]."""
    for m, (out, packed) in enumerate(zip(left_out, part.packed)):
        own = slice(None) if out is None else part.fold != out
        rows, y = part.rows[own], part.y[own]
        for first in range(0, trees, 4):
            group = range(first, min(first + 4, trees))
            sides = {t: [packed.goes_right(level) for level in grown[m, t]] for t in group}
            nodes = 1 << len(grown[m, first])
            sums = {t: [np.zeros((2, nodes * size)) for size in packed.sizes] for t in group}
            for at in range(0, len(rows), CHUNK_ROWS):
                chunk = slice(at, at + CHUNK_ROWS)
                bits = _random_bits(rows[chunk], first // 4)
                for t in group:
                    drawn = DRAWS[bits[:, t - first]]
                    kept = np.flatnonzero(drawn)
                    n = drawn[kept].astype(float)
                    target = n * y[chunk][kept]
                    columns = [c[chunk][kept] for c in packed.columns]
                    node = np.zeros(len(kept), dtype=np.int32)
                    for level in sides[t]:
                        right = np.zeros(len(kept), dtype=bool)
                        for column, size, side in zip(columns, packed.sizes, level):
                            if side is not None:
                                right |= side[node * np.int32(size) + column]
                        node = 2 * node + right
                    for column, size, total in zip(columns, packed.sizes, sums[t]):
                        place = (node * np.int32(size) + column).astype(np.intp)
                        total[0] += np.bincount(place, n, nodes * size)
                        total[1] += np.bincount(place, target, nodes * size)
            for t in group:
                yield (m, t), np.stack([packed.by_feature([s[i] for s in sums[t]], nodes) for i in (0, 1)])


def _best_splits(counts: np.ndarray, widths: list[int], min_leaf: int) -> np.ndarray:
    """Per node: feature (-1: none), last bin that goes left, gain, and rows and targets of both sides."""
    start = np.cumsum([0, *widths])
    feature = np.repeat(np.arange(len(widths)), widths)
    total = counts[:, :, :widths[0]].sum(axis=2)[:, :, None]
    running = np.concatenate([np.zeros((*counts.shape[:2], 1)), np.cumsum(counts, axis=2)], axis=2)
    left = running[:, :, 1:] - running[:, :, start[feature]]
    right = total - left
    last = np.isin(np.arange(len(feature)), start[1:] - 1)
    allowed = (left[0] >= min_leaf) & (right[0] >= min_leaf) & ~last
    parent = total[1] ** 2 / np.maximum(total[0], 1)
    gain = np.where(allowed, left[1] ** 2 / np.maximum(left[0], 1) + right[1] ** 2 / np.maximum(right[0], 1)
                    - parent, -np.inf)
    # Equal splits differ by rounding only; the first one counts, whatever the order of the sums.
    slack = 1e-11 * (1 + parent)
    best = np.argmax(gain >= gain.max(axis=1, keepdims=True) - slack, axis=1)
    node = np.arange(len(best))
    found = np.column_stack([feature[best], best - start[feature[best]], gain[node, best], left[0, node, best],
                             left[1, node, best], right[0, node, best], right[1, node, best]])
    found[gain[node, best] <= slack[:, 0], 0] = -1
    return np.column_stack([found, total[0], total[1]])


def grow_forests(rows: DataFrame, left_out: list[int | None], trees: int, depth: int, min_leaf: int,
                 max_bins: int) -> list[list[list[dict]]]:
    """The trees of one forest per entry of ``left_out``, which names the fold that it does not see.

    ``rows`` has ``row`` (a hash), ``y``, ``fold`` and ``x`` (an array). A tree is a list of nodes with
    their id, children, split, prediction and number of drawn rows.
    """
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    total = sum(sizes.values())
    if not total:
        raise ValueError("a forest needs training rows")
    counts = [total - sizes.get(k, 0) for k in left_out]
    shares = [min(1.0, BORDER_ROWS / max(n, 1)) for n in counts]
    place = F.col("row") / F.lit(2.0 ** 64) + 0.5
    sample = rows.where(place <= max(shares)).select("fold", place.alias("place"), "x").toPandas()
    x = np.stack(sample["x"].to_numpy()).astype(float)
    borders = [_borders(x[((sample["fold"] != k) & (sample["place"] <= share)).to_numpy()], max_bins)
               for k, share in zip(left_out, shares)]
    widths = [[len(b) + 1 for b in own] for own in borders]

    def parts(batches: Iterator[tuple]) -> Iterator[_Part]:
        waiting: list[tuple] = []
        for batch in batches:
            waiting.append(batch)
            if sum(len(b[0]) for b in waiting) >= 2 * PART_ROWS:
                yield _part(waiting, left_out, borders)
                waiting = []
        if waiting:
            yield _part(waiting, left_out, borders)

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_pydict({
                    name: [np.ascontiguousarray(v, kind).tobytes()] for name, v, kind in (
                        ("row", b.column("row"), np.int64), ("y", b.column("y"), float),
                        ("fold", b.column("fold"), np.int32), ("x", b.column("x").flatten(), float))})

    spark = rows.sparkSession
    tasks = max(min(spark.sparkContext.defaultParallelism, 1 + total // CHUNK_ROWS), total // PART_ROWS)
    features = len(widths[0])
    blocks = (rows.select("row", "y", "fold", "x").repartition(tasks, "row")
              .mapInArrow(arrays, "row binary, y binary, fold binary, x binary").rdd
              .map(lambda r: (np.frombuffer(r[0], np.int64), np.frombuffer(r[1]), np.frombuffer(r[2], np.int32),
                              np.frombuffer(r[3]).reshape(-1, features)))
              .mapPartitions(parts).persist(StorageLevel.MEMORY_AND_DISK))
    grown: dict[tuple[int, int], Splits] = {(m, t): [] for m in range(len(left_out)) for t in range(trees)}
    levels: dict[tuple[int, int], list[np.ndarray]] = {key: [] for key in grown}
    for _ in range(depth):
        found = (blocks.flatMap(lambda p, grown=grown: _histograms(p, left_out, grown, trees))
                 .reduceByKey(lambda a, b: a + b, tasks)
                 .map(lambda kv: (kv[0], _best_splits(kv[1], widths[kv[0][0]], min_leaf))).collect())
        following = {}
        for key, level in found:
            if levels[key]:  # what lies below a leaf is no node
                level[np.repeat(levels[key][-1][:, 0] < 0, 2), 0] = -1
            levels[key].append(level)
            following[key] = [*grown[key], [None if f < 0 else (int(f), int(b)) for f, b in level[:, :2]]]
        grown = following
    blocks.unpersist()
    return [[_nodes(levels[m, t], borders[m]) for t in range(trees)] for m in range(len(left_out))]


def _nodes(levels: list[np.ndarray], borders: list[np.ndarray]) -> list[dict]:
    """A tree's levels as a list of its nodes, the root first."""
    out: list[dict] = []

    def add(level: int, place: int, n: float, total: float) -> int:
        node = {"id": len(out), "prediction": total / n if n else 0.0, "impurityStats": [n], "gain": 0.0,
                "leftChild": -1, "rightChild": -1, "split": None}
        out.append(node)
        if level < len(levels) and levels[level][place, 0] >= 0:
            f, b, gain, n_left, left, n_right, right = levels[level][place, :7].tolist()
            node["split"] = {"featureIndex": int(f), "numCategories": -1,
                             "leftCategoriesOrThreshold": [float(borders[int(f)][int(b)])]}
            node["gain"] = gain
            node["leftChild"] = add(level + 1, 2 * place, n_left, left)
            node["rightChild"] = add(level + 1, 2 * place + 1, n_right, right)
        return node["id"]

    add(0, 0, *levels[0][0, 7:].tolist())
    return out


class _ForestColumns(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    pass


class ForestModel(Model, _ForestColumns, DefaultParamsWritable, DefaultParamsReadable):
    """A fitted forest; the prediction is the mean of its trees."""

    trees = Param(Params._dummy(), "trees", "nodes of every tree, as JSON", TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "length of the feature vector", TypeConverters.toInt)

    def nodes(self) -> list[list[dict]]:
        # A bootstrap sample without any row, possible for a few rows only, gives no tree.
        found = json.loads(self.getOrDefault(self.trees))
        return [t for t in found if t[0]["impurityStats"][0]] or found

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the squared error that splits take away, averaged over trees."""
        total = np.zeros(self.getOrDefault(self.numFeatures))
        for tree in self.nodes():
            own = np.zeros(len(total))
            for node in tree:
                if node["split"]:
                    own[node["split"]["featureIndex"]] += node["gain"]
            total += own / own.sum() if own.sum() else 0
        return Vectors.dense(total / total.sum() if total.sum() else total)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, width = self.nodes(), self.getOrDefault(self.numFeatures)
        flat = []
        for tree in trees:
            # A leaf is its own child, so that every row can take the same number of steps.
            feature = np.array([n["split"]["featureIndex"] if n["split"] else 0 for n in tree])
            border = np.array([n["split"]["leftCategoriesOrThreshold"][0] if n["split"] else 0.0 for n in tree])
            child = np.array([(n["leftChild"], n["rightChild"]) if n["split"] else (n["id"],) * 2
                              for n in tree]).ravel()
            flat.append((feature, border, child, np.array([n["prediction"] for n in tree]), _depth(tree, 0)))

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            x = features.flatten().to_numpy(zero_copy_only=False)
            start, total = np.arange(len(features)) * width, np.zeros(len(features))
            for feature, border, child, value, steps in flat:
                node = np.zeros(len(total), dtype=np.int64)
                for _ in range(steps):
                    node = child[2 * node + ~(x[start + feature[node]] <= border[node])]
                total += value[node]
            return pa.array(total / len(flat))

        return dataset.withColumn(self.getPredictionCol(), predict(vector_to_array(F.col(self.getFeaturesCol()))))


def _depth(tree: list[dict], node: int) -> int:
    own = tree[node]
    return 1 + max(_depth(tree, own["leftChild"]), _depth(tree, own["rightChild"])) if own["split"] else 0


class ForestRegressor(Estimator, _ForestColumns):
    """Fits forests of bootstrapped squared-error trees that consider every feature at every split."""

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", key: str, trees: int = 100, depth: int = 5,
                 min_leaf: int = 10, max_bins: int = 64, seed: int = 0):
        super().__init__()
        self._set(featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol)
        self.key, self.seed = key, seed
        self.settings = trees, depth, min_leaf, max_bins

    def _fit(self, dataset: DataFrame) -> ForestModel:
        return self.fit_folds(dataset.withColumn("fold", F.lit(0)), [None])[0]

    def fit_folds(self, dataset: DataFrame, left_out: list[int | None]) -> list[ForestModel]:
        """One forest per entry, fitted without the rows whose ``fold`` it names."""
        x = vector_to_array(F.col(self.getFeaturesCol()))
        rows = dataset.select("fold", F.col(self.getLabelCol()).alias("y"), x.alias("x"), self.key)
        rows = rows.withColumn("row", F.xxhash64(F.lit(self.seed), self.key, "y", "x"))
        grown = grow_forests(rows, left_out, *self.settings)
        width = len(dataset.select(x.alias("x")).first()["x"])
        return [ForestModel()._set(trees=json.dumps(trees), numFeatures=width, featuresCol=self.getFeaturesCol(),
                                   labelCol=self.getLabelCol(), predictionCol=self.getPredictionCol())
                for trees in grown]
