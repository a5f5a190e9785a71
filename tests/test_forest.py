"""Forests grown together, and boosted trees as tables, against plain loops."""

import numpy as np
import pytest
from tripcast.operators import forest as FO
from tripcast.operators import models as MD
from tripcast.plans import modelling as M
from tripcast.plans import trees as T


def test_splits_are_the_best_ones_and_leaves_hold_means(spark):
    source = np.random.default_rng(5)
    x = np.column_stack([source.uniform(0, 9, 600).round(1), source.integers(0, 2, 600), source.integers(0, 2, 600)])
    x[::50, 0] = np.nan
    y = np.where(x[:, 0] > 4, 30.0, 10.0) + 8 * x[:, 1] + source.integers(0, 4, 600)
    rows = source.integers(-2 ** 63, 2 ** 63 - 1, 600)
    table = spark.createDataFrame([(int(r), float(v), 0, a.tolist()) for r, v, a in zip(rows, y, x)],
                                  "row long, y double, fold int, x array<double>")
    (trees,) = FO.grow_forests(table, [None], 6, 3, 10, 32)
    borders = FO._borders(x, 32)

    def check(tree, node, own, drawn, depth):
        n, total = drawn[own].sum(), (drawn * y)[own].sum()
        assert node["impurityStats"] == [n] and node["prediction"] == pytest.approx(total / n)
        gains = {}
        for j in range(3):
            for border in borders[j]:
                left = own & (x[:, j] <= border)
                a, b = drawn[left].sum(), n - drawn[left].sum()
                if min(a, b) >= 10:
                    s = (drawn * y)[left].sum()
                    gains[j, border] = s * s / a + (total - s) ** 2 / b - total ** 2 / n
        if node["split"] is None:
            assert depth == 3 or max(gains.values(), default=0) < 1e-6
            return
        j, border = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        assert gains[j, border] == pytest.approx(max(gains.values())) == node["gain"]
        left = x[:, j] <= border
        check(tree, tree[node["leftChild"]], own & left, drawn, depth + 1)
        check(tree, tree[node["rightChild"]], own & ~left, drawn, depth + 1)

    for t, tree in enumerate(trees):
        drawn = FO.DRAWS[FO._random_bits(rows.view(np.uint64), t // 4)[:, t % 4]].astype(float)
        check(tree, tree[0], np.ones(600, dtype=bool), drawn, 0)


def test_fold_forests_take_no_jobs_of_their_own(spark, small_dir):
    s = M.modelling_session(spark, small_dir)
    folded = T.FE.kfold_assign(s.train)
    s.split.count()  # filling the cache takes a job
    context, jobs = spark.sparkContext, []
    for left_out in ([None], [0, 1, 2, 3, 4, None]):
        context.setJobGroup(f"forests-{len(left_out)}", "forests")
        MD.fit_folds(M.FOREST, MD.random_forest(4, 3), folded, s.encoding, left_out)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"forests-{len(left_out)}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
