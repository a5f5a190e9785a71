"""Modelling jobs against NumPy and pandas, on tree models of a few rounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripcast.operators import boosting as B
from tripcast.operators import features as FE
from tripcast.operators import models as MD
from tripcast.plans import modelling as M
from tripcast.plans import operations
from tripcast.plans import trees as T


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """A table folder whose session already holds small tree models, so every job runs quickly."""
    path = str(tmp_path_factory.mktemp("model-jobs"))
    spark.read.parquet(f"{small_dir}/delivery_times.parquet").write.parquet(
        f"{path}/delivery_times.parquet")
    s = M.modelling_session(spark, path)
    s.models[M.FOREST] = T.fit_forest(s, num_trees=5, max_depth=3)
    for name, symmetric in ((M.BOOSTED, False), (M.SYMMETRIC, True)):
        params = B.BoostParams(rounds=5, depth=2, learning_rate=0.4, l2=float(symmetric),
                               symmetric=symmetric)
        s.models[name] = T.fit_boosted_family(name, s.train, s.encoding, params, symmetric)
    return path


@pytest.fixture(scope="module")
def scored(spark, folder):
    """The written predictions with the segment columns of their rows."""
    rows = M.modelling_session(spark, folder).split.select(
        "Order_ID", *M.SEGMENTS).distinct().toPandas()
    return M.predictions(spark, folder).toPandas().merge(rows, on="Order_ID")


def errors(rows: pd.DataFrame) -> dict[str, float]:
    y, p = rows["y_true"].to_numpy(), rows["y_pred"].to_numpy()
    return {"R2": 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(),
            "MAE": np.abs(y - p).mean(), "MAPE": (np.abs(y - p) / np.abs(y)).mean(),
            "RMSE": np.sqrt(((y - p) ** 2).mean())}


def lasso_inputs(s, rows):
    """Encoded feature matrix and target of prepared rows."""
    model = M.fitted(s, M.LASSO)
    pdf = model.pipeline.stages[0].transform(rows).toPandas()
    columns = [f"{MD.ENC_PREFIX}{n}" for n in model.features]
    return pdf[columns].to_numpy(float), pdf["Delivery_Time_min"].to_numpy(float)


def test_predictions_cover_every_row_and_follow_the_coefficients(spark, folder, scored):
    s = M.modelling_session(spark, folder)
    assert (scored.groupby("model").size() == s.split.count()).all()
    assert set(scored["model"]) == set(M.MODEL_NAMES)
    x, _ = lasso_inputs(s, s.split.orderBy("Order_ID"))
    coef = dict(M.lasso_regression(spark, folder).collect())
    expected = x @ [coef[n] for n in M.fitted(s, M.LASSO).features] + coef["intercept"]
    lasso = scored[scored["model"] == M.LASSO].sort_values("Order_ID")
    assert np.allclose(lasso["y_pred"], expected)


def test_error_tables(spark, folder, scored):
    test = scored[scored["dataset"] == "test"]
    for row in M.metrics_by_model(spark, folder).collect():
        for name in M.MODEL_NAMES:
            assert row[name] == pytest.approx(errors(test[test["model"] == name])[row["Metric"]])
    summary = M.model_summary(spark, folder).collect()
    assert [r["Dataset"] for r in summary] == ["Train"] * 4 + ["Test"] * 4
    for row in summary:
        part = scored[scored["dataset"] == row["Dataset"].lower()]
        for name in M.MODEL_NAMES:
            value = errors(part[part["model"] == name])[row["Metric"]]
            assert abs(row[name] - value) <= 0.005 + 1e-9


def test_r2_by_segment(spark, folder, scored):
    test = scored[scored["dataset"] == "test"]
    found = M.r2_by_segment(spark, folder).toPandas()
    assert len(found) == sum(len(test[["model", c]].drop_duplicates()) for c in M.SEGMENTS)
    for row in found.itertuples():
        part = test[(test["model"] == row.model) & (test[row.column] == row.level)]
        assert row.n_rows == len(part)
        if len(part) > 1:
            assert row.r2 == pytest.approx(errors(part)["R2"])
    means = M.mean_r2_by_segment(spark, folder).toPandas()
    expected = found.groupby(["column", "level"])["r2"].mean()
    assert np.allclose(means["r2"], [expected[c, v] for c, v in zip(means["column"], means["level"])])
    assert means["r2"].is_monotonic_increasing


def test_predicted_vs_actual_counts(spark, folder, scored):
    test = scored[(scored["model"] == M.LASSO) & (scored["dataset"] == "test")]
    found = M.predicted_vs_actual(spark, folder).toPandas()
    low, high = test[["y_true", "y_pred"]].min().min(), test[["y_true", "y_pred"]].max().max()
    assert found["range_lo"].unique() == [low] and found["range_hi"].unique() == [high]
    bins = np.minimum(np.floor(50.0 * (test[["y_true", "y_pred"]] - low) / (high - low)), 49).astype(int)
    expected = bins.value_counts().to_dict()
    whole = found[found["segment_column"] == "all"]
    assert {(r.x_bin, r.y_bin): r.n for r in whole.itertuples()} == expected
    for column in M.SEGMENTS:
        counts = found[found["segment_column"] == column].groupby("level")["n"].sum()
        assert counts.to_dict() == test[column].value_counts().to_dict()


def test_lasso_curve_and_grid_search(spark, folder, scored):
    curve = {r["alpha"]: r for r in M.validation_curve(spark, folder).collect()}
    lasso = scored[scored["model"] == M.LASSO]
    assert list(curve) == M.ALPHAS
    for dataset in ("train", "test"):
        assert curve[0.1][f"{dataset}_rmse"] == pytest.approx(
            errors(lasso[lasso["dataset"] == dataset])["RMSE"], abs=1e-6)

    s = M.modelling_session(spark, folder)
    folded = FE.kfold_assign(s.train)
    rmse = []
    for k in range(FE.N_FOLDS):
        model = MD.fit_model(M.LASSO, MD.lasso_regression(1.0), folded.where(F.col("fold") != k),
                             s.encoding)
        held = model.score(folded.where(F.col("fold") == k)).toPandas()
        rmse.append(errors(held.rename(columns={"Delivery_Time_min": "y_true"}))["RMSE"])
    grid = M.lasso_grid_search_cv(spark, folder).toPandas()
    assert grid.set_index("alpha")["mean_cv_rmse"][1.0] == pytest.approx(np.mean(rmse), abs=1e-6)
    chosen = grid[grid["is_selected"]]
    assert len(chosen) == 1
    assert chosen["mean_cv_rmse"].iloc[0] == pytest.approx(grid["mean_cv_rmse"].min(), abs=1e-9)


def test_per_weather_models_are_optimal(spark, folder):
    s = M.modelling_session(spark, folder)
    found = M.per_weather_models(spark, folder).toPandas()
    assert set(found["weather"]) == set(s.encoding.vocab["Weather"])
    for level, part in found.groupby("weather"):
        coef = dict(zip(part["feature"], part["coefficient"]))
        x, y = lasso_inputs(s, s.train.where(F.col("Weather") == level))
        weights = np.array([coef[n] for n in M.fitted(s, M.LASSO).features])
        rest = y - x @ weights - coef["intercept"]
        slope = x.T @ rest / len(y)
        # At the minimum each slope equals the penalty, or is below it where the weight is zero.
        assert abs(rest.mean()) < 1e-4
        assert (np.abs(slope) <= 0.1 + 1e-3).all()
        used = np.abs(weights) > 1e-6
        assert np.allclose(slope[used], 0.1 * np.sign(weights[used]), atol=1e-3)


def test_calibration_is_the_isotonic_fit(spark, folder, scored):
    rainy = scored[(scored["model"] == M.LASSO) & (scored["Weather"] == "Rainy")]
    train = rainy[rainy["dataset"] == "train"].groupby("y_pred")["y_true"].agg(["mean", "size"])
    pools = []
    for mean, size in train.itertuples(index=False):
        pools.append([mean, size, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            m, n, k = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][1] + m * n) / (pools[-1][1] + n),
                         pools[-1][1] + n, pools[-1][2] + k]
    fitted = np.repeat([p[0] for p in pools], [p[2] for p in pools])
    found = M.calibrated_predictions(spark, folder).toPandas()
    assert len(found) == (rainy["dataset"] == "test").sum()
    assert np.allclose(found["y_calibrated"], np.interp(found["y_pred"], train.index, fitted))


def test_prediction_intervals_use_train_residuals(spark, folder, scored):
    lasso = scored[scored["model"] == M.LASSO]
    train = lasso[lasso["dataset"] == "train"]
    found = M.prediction_intervals(spark, folder).toPandas()
    assert len(found) == (lasso["dataset"] == "test").sum()
    for level, part in found.groupby("weather"):
        own = train[train["Weather"] == level]
        low, high = np.quantile(own["y_true"] - own["y_pred"], [0.1, 0.9], method="inverted_cdf")
        assert np.allclose(part["lower"], part["y_pred"] + low)
        assert np.allclose(part["upper"], part["y_pred"] + high)


def test_saved_models_score_alike(spark, folder, scored):
    both = M.model_roundtrip(spark, folder).toPandas()
    assert set(both["model"]) == {M.LASSO, M.FOREST}
    assert (both["y_pred_saved"] == both["y_pred_loaded"]).all()
    batch = operations.delivery_time_batch_scoring(spark, folder).toPandas()
    joined = scored[scored["model"] == M.LASSO].merge(batch, on="Order_ID")
    assert len(joined) and np.allclose(joined["y_pred"], joined["predicted_delivery_time_min"])
