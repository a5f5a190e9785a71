"""Model fits against NumPy solutions, the boosting engine and tree attributions."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.operators import boosting as B
from tripcast.operators import evaluation as EV
from tripcast.plans import modelling as M
from tripcast.plans import trees


def _train_matrix(spark, folder):
    s = M.modelling_session(spark, folder)
    names = s.encoding.encoded_feature_names()
    pdf = s.inputs.encoded().where("dataset = 'train'").toPandas()
    return s, names, pdf[names].to_numpy(float), pdf["Delivery_Time_min"].to_numpy(float)


def test_least_squares_equals_numpy(spark, small_dir):
    s, names, x, y = _train_matrix(spark, small_dir)
    coef = dict(M.linear_regression(spark, small_dir).collect())
    beta = np.linalg.lstsq(np.column_stack([x, np.ones(len(x))]), y, rcond=None)[0]
    for i, n in enumerate(names):
        assert coef[n] == pytest.approx(beta[i], abs=1e-6)
    assert coef["intercept"] == pytest.approx(beta[-1], abs=1e-6)


def test_lasso_meets_coordinate_descent(spark, small_dir):
    s, names, x, y = _train_matrix(spark, small_dir)
    coef = dict(M.lasso_regression(spark, small_dir).collect())
    n, alpha = len(y), 0.1
    w, b = np.zeros(x.shape[1]), y.mean()
    for _ in range(5000):
        old = w.copy()
        for j in range(x.shape[1]):
            r = y - b - x @ w + x[:, j] * w[j]
            rho, z = x[:, j] @ r / n, x[:, j] @ x[:, j] / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / z if z > 0 else 0.0
        b = (y - x @ w).mean()
        if np.max(np.abs(w - old)) < 1e-12:
            break
    for i, name in enumerate(names):
        assert coef[name] == pytest.approx(w[i], abs=1e-4)


def test_metrics_edge_cases(spark):
    # Made-up predictions: a one-row segment, a constant target fitted exactly, a target of 0.
    rows = [("a", 5.0, 5.0), ("b", 3.0, 3.0), ("b", 3.0, 3.0), ("c", 0.0, 1.0), ("c", 2.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, y_true double, y_pred double")
    out = {r["g"]: r for r in EV.regression_metrics(df, ["g"]).collect()}
    assert out["a"]["r2"] is None
    assert out["b"]["r2"] == 1.0
    assert out["c"]["r2"] == pytest.approx(0.0)
    assert out["c"]["mape"] == pytest.approx((1 / 2.220446049250313e-16 + 0.5) / 2)
    assert out["c"]["rmse"] == pytest.approx(1.0)


def _toy(spark):
    # Made-up rows: y depends on a numeric column with nulls and on a category.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        x = None if i % 17 == 0 else float(rng.uniform(0, 10))
        c = float(i % 3)
        y = (3.0 * (x if x is not None else 12.0)) + (10.0 if c == 2 else 0.0) + float(rng.normal())
        rows.append((0, i, x, c, y))
    return spark.createDataFrame(rows, "model_id int, Order_ID long, x double, c double, label double")


def test_boosting_takes_a_category_of_a_hundred_levels(spark):
    rows = [(0, float(i % 100), float(i % 7), 10.0 if i % 100 % 3 else 0.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "model_id int, level double, other double, label double")
    bins = B.fit_bins(df, ["level", "other"], [True, False], n_levels=[100, 0])
    params = B.BoostParams(rounds=20, depth=2, learning_rate=0.5, l2=0.0)
    model = B.train_lockstep(df, bins, [params])[0]
    worst = B.score(model, df).agg(F.max(F.abs(F.col("y_pred") - F.col("label")))).first()[0]
    assert worst < 0.01


def test_a_replaced_table_gets_new_coefficients(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/delivery_times.parquet")
    folder = str(tmp_path)
    table.write.parquet(f"{folder}/delivery_times.parquet")
    before = dict(M.linear_regression(spark, folder).collect())
    table.withColumn("Delivery_Time_min", F.col("Delivery_Time_min") + 10).write.mode(
        "overwrite").parquet(f"{folder}/delivery_times.parquet")
    after = dict(M.linear_regression(spark, folder).collect())
    assert after["intercept"] != before["intercept"]


def test_own_target_stays_out_of_its_encoding(spark, small_dir):
    s = M.modelling_session(spark, small_dir)
    own = s.train.agg(F.min("Order_ID")).first()[0]

    def encodings(shift):
        target = F.col("Delivery_Time_min") + F.when(F.col("Order_ID") == own, shift).otherwise(0)
        rows = trees.native_columns(s.encoding, trees.lockstep_rows(
            s.train.withColumn("Delivery_Time_min", target), with_cv=False))
        fold = trees.hash_unit32(f"{trees.FE.SPLIT_SEED}:ts:", F.col("Order_ID")) % trees.FE.N_FOLDS
        encoded = trees.with_target_statistics(rows.withColumn("_ts_fold", fold.cast("int")),
                                               trees.fit_target_statistics(rows), "_ts_fold", "model_id")
        columns = [f"{trees.MD.ENC_PREFIX}{c}" for c in trees.CATEGORICAL_FEATURES]
        return {r[0]: r[1:] for r in encoded.select("Order_ID", *columns).collect()}

    before, after = encodings(0), encodings(1000)
    assert before[own] == pytest.approx(after[own], abs=1e-9)
    assert any(before[k] != pytest.approx(after[k], abs=1e-6) for k in before)


def test_symmetric_trees_fit_and_score_with_few_rounds(spark, small_dir):
    s = M.modelling_session(spark, small_dir)
    params = B.BoostParams(rounds=3, depth=2, learning_rate=0.5, l2=1.0, symmetric=True)
    model = trees.fit_boosted_family("symmetric", s.train, s.encoding, params, True)
    test = s.split.where("dataset = 'test'")
    errors = EV.regression_metrics(trees.MD.predictions_table(model, test), ["dataset"]).first()
    assert errors["r2"] > 0.3 and model.cv["r2"] > 0.3


def test_a_level_of_a_small_state_is_one_task(spark):
    df = _toy(spark)
    bins = B.fit_bins(df, ["x", "c"], [False, True], 16, [0, 3])
    context, group = spark.sparkContext, "one-task-levels"
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        B.train_lockstep(df, bins, [B.BoostParams(rounds=2, depth=2)],
                         on_round=lambda r, models: context.setJobGroup(group, "second round"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
    assert len(jobs) == 2
    assert [tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs] == [1, 1]


def test_packed_columns_keep_the_histogram_of_every_feature():
    bins = B.FeatureBins(list("abcd"), [True] * 4, [[]] * 4, [70, 9, 60, 3])
    packing, source = B._Packing(bins), np.random.default_rng(5)
    rows = np.stack([source.integers(-1, bins.n_bins(j), 500) for j in range(4)], axis=1)
    columns = []
    for own in packing.columns:
        column = np.zeros(500, np.int64)
        for j in own:
            column = column * packing.widths[j] + rows[:, j] + 1
        columns.append(column)
    assert len(columns) < 4
    residual = source.normal(size=500)
    split = B.Split(2, [-1, *range(20, 61)])
    block = B._Block(0, columns, np.full(500, 2), residual)
    sums, counts = B._histogram(block, {0: [[split]]}, packing)[0]
    right = np.isin(rows[:, 2], split.right_bins)
    for node, j in itertools.product((0, 1), range(4)):
        for b in range(-1, bins.n_bins(j)):
            some = (right == node) & (rows[:, j] == b)
            assert sums[node, j, b + 1] == pytest.approx(residual[some].sum(), abs=1e-9)
            assert counts[node, j, b + 1] == 2 * some.sum()
