"""Sweeps over weighted cells against the distributed engine, exact medians, and recent deliveries."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tripcast.operators import boosting as B
from tripcast.operators import sweeps as SW
from tripcast.operators.stats import exact_medians
from tripcast.plans import trees as T


@pytest.fixture(scope="module")
def table(spark):
    # Made-up rows: the target follows a number and a category; some numbers are missing.
    source, rows = random.Random(3), []
    for i in range(600):
        x, level = source.choice([*range(12), None]), source.randrange(4)
        rows.append((i, None if x is None else float(x), float(level),
                     (x or 3) * 2.0 + level * level + source.random(), "test" if i % 5 == 0 else "train"))
    return spark.createDataFrame(rows, "id long, x double, level double, y double, dataset string")


@pytest.mark.parametrize("symmetric", [False, True])
def test_cells_train_the_same_trees(table, symmetric):
    train = table.where("dataset = 'train'")
    bins = B.fit_bins(train, ["x", "level"], [False, not symmetric], 12, [0, 4])
    params = B.BoostParams(6, 3, 0.3, 1.0 if symmetric else 0.0, 1, symmetric)
    found = SW.train(SW.collect_cells(table, bins, "y"), bins, params, [2, 6])
    model = B.train_lockstep(train.withColumn("model_id", F.lit(0)), bins, [params], "y")[0]
    for rounds, *errors in found:
        gap = F.col("y") - F.col("y_pred")
        scored = B.score(model.prefix(rounds), table).groupBy("dataset").agg(F.sqrt(F.avg(gap * gap)))
        expected = dict(rows_of(scored))
        assert errors == pytest.approx([expected["train"], expected["test"]], rel=1e-9)


def test_exact_medians(spark):
    source = random.Random(2)
    for size in (1, 2, 7, 1000, 1001):
        rows = [(source.choice([1.0, 2.0]), source.lognormvariate(0, 9), float(i), None) for i in range(size)]
        table = spark.createDataFrame(rows + [(None,) * 4], "a double, b double, c double, d double")
        for accuracy in (10, 10_000):  # a rough percentile only takes more rounds
            found = exact_medians(table, ["a", "b", "c", "d"], accuracy)
            assert found.pop("d") is None
            assert found == {c: statistics.median(r[i] for r in rows) for i, c in enumerate("abc")}
