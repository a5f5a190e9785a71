"""Boosting over cells: the same trees as over distributed rows, with few Spark jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tripcast.operators import boosting as B
from tripcast.operators import cell_boosting as CB
from tripcast.plans import trees as T


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows of two models: the target follows two numbers and a category; some numbers are missing.
    source, out = random.Random(8), []
    for i in range(1500):
        x, z, level = source.choice([*range(20), None]), source.randrange(9), source.randrange(5)
        y = (x or 4) * 1.5 + z * (level == 2) + level ** 2 + source.random()
        out += [(m, None if x is None else float(x), float(z), float(level), y) for m in (0, 1) if m or i % 4]
    return spark.createDataFrame(out, "model_id int, x double, z double, level double, label double")


def fits(rows, train, symmetric, rounds=12):
    bins = B.fit_bins(rows, ["x", "z", "level"], [False, False, not symmetric], 20, [0, 0, 5])
    params = B.BoostParams(rounds, 3, 0.3, 2.0 if symmetric else 0.0, 1, symmetric)
    return train(rows, bins, [params, params])


@pytest.mark.parametrize("symmetric", [False, True])
def test_cells_give_the_trees_of_distributed_rows(rows, symmetric):
    for cells, rows_ in zip(fits(rows, CB.train, symmetric), fits(rows, B.train_lockstep, symmetric)):
        assert cells.base == pytest.approx(rows_.base)
        assert len(cells.trees) == len(rows_.trees) == 12
        for a, b in zip(cells.trees, rows_.trees):
            assert a.splits == b.splits and a.covers == b.covers
            assert a.values == pytest.approx(b.values, abs=1e-9)


def test_too_many_cells_train_over_distributed_rows(rows, monkeypatch):
    expected = fits(rows, CB.train, True, 3)
    monkeypatch.setattr(CB, "MOST_CELLS", 10)
    for a, b in zip(fits(rows, CB.train, True, 3), expected):
        assert [t.splits for t in a.trees] == [t.splits for t in b.trees]


def test_more_rounds_take_no_more_jobs(rows, spark):
    context, jobs = spark.sparkContext, []
    for rounds in (2, 40):
        context.setJobGroup(f"cells-{rounds}", "boosting")
        fits(rows, CB.train, True, rounds)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"cells-{rounds}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_borders_of_target_statistics_lie_between_levels():
    # Made-up sums: with the prior's weight of 1, the statistics are 30, 10 and 20.
    stats = {"prior": {"5|-1": 10.0}, "cells": {
        f"5|Weather|{level}": {"s": 100 * mean - 10.0, "n": 99, "folds": {}}
        for level, mean in enumerate((30.0, 10.0, 20.0))}}
    (name, borders), = T.statistic_borders(stats, 62).items()
    assert name.endswith("Weather") and borders == pytest.approx([15.0, 25.0])
    assert T.statistic_borders(stats, 2) == {}
