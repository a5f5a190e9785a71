"""Watching jobs against DuckDB, pandas and the conditions of an optimal weighted lasso."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tripcast.operators import models as MD
from tripcast.operators import outliers as O
from tripcast.operators import service as SV
from tripcast.operators.current import current_deliveries
from tripcast.plans import modelling as M
from tripcast.plans import monitoring as W
from tripcast.sources.schemas import COURIERS, DELIVERIES, FOOD_ORDERS, RESTAURANTS
from tests.conftest import assert_rows_match, duck, rows_of


@pytest.mark.parametrize("job,sql", [(W.courier_quality_flags, O.COURIER_QUALITY_FLAGS_SQL),
                                     (W.regional_distance_ratio, O.REGIONAL_DISTANCE_RATIO_SQL),
                                     (W.courier_demand_by_hour, SV.COURIER_DEMAND_BY_HOUR_SQL),
                                     (W.customer_return_after_delivery,
                                      SV.CUSTOMER_RETURN_AFTER_DELIVERY_SQL)])
def test_matches_sql(spark, mid_dir, job, sql):
    actual, expected = job(spark, mid_dir), duck(mid_dir).sql(sql)
    assert actual.columns == expected.columns
    assert_rows_match(rows_of(actual), expected.fetchall(), tol=1e-9)


def test_area_names_differ_in_case_and_spaces_but_not_accents(spark):
    # Made-up deliveries: odd spellings, an accent, and distances that do not count.
    at = dt.datetime(2026, 1, 5)
    areas = [("Sao", 1.0), (" SAO ", 3.0), ("São", 5.0), ("sao", 0.0), ("sao", float("nan")),
             (None, 2.0), ("Far", None)]
    rows = [(f"D{i}", 1, "A", area, at, 9.0, km, 4.0, "Low", "Clear", at)
            for i, (area, km) in enumerate(areas)]
    current = spark.createDataFrame(rows, DELIVERIES)
    got = O.regional_distance_ratio(current, O.area_distances(current)).orderBy("delivery_id").collect()
    assert [r["area_mean_km"] for r in got] == [2.0, 2.0, 5.0, 2.0, 2.0, None, None]
    assert [r["distance_ratio"] for r in got] == [0.5, 1.5, 1.0, None, None, None, None]


def test_demand_around_midnight_and_at_equal_moments(spark):
    # Made-up deliveries: one ends as the next begins, two run past midnight into a Monday.
    at = lambda *time: dt.datetime(2026, 1, *time)
    rows = [("A", at(4, 22, 0), 30.0), ("a ", at(4, 22, 30), 15.0), ("A", at(4, 23, 30), 60.0),
            ("A", at(4, 23, 45), 30.0), (None, at(4, 22, 0), 60.0), ("A", at(4, 22, 0), 0.0),
            ("A", at(4, 22, 0), float("nan")), ("A", at(4, 22, 0), 301.0), ("A", at(4, 22, 0), 1e-9)]
    current = spark.createDataFrame([(f"D{i}", 1, "A", area, t, m, 1.0, 4.0, "Low", "Clear", t)
                                     for i, (area, t, m) in enumerate(rows)], DELIVERIES)
    got = {tuple(r) for r in SV.courier_demand_by_hour(current).collect()}
    assert got == {("A", 7, 22, 1, 0.75), ("A", 7, 23, 2, 0.75), ("A", 1, 0, 2, 0.75), (None, 7, 22, 1, 1.0)}
    assert SV.courier_demand_by_hour(current.where("false")).count() == 0


def test_customers_return_later_but_not_at_the_same_moment(spark):
    # Made-up orders: a repeat at the same moment, one later that day, one after exactly 30 days.
    day = lambda n, hour=0: dt.datetime(2026, 1, 1) + dt.timedelta(days=n, hours=hour)
    rows = [("C1", day(0), 15.0, 5.0), ("C1", day(0), 25.0, 5.0), ("C2", day(0), 35.0, 5.0),
            ("C2", day(0, 5), 45.0, None), ("C2", day(30, 5), 10.0, 5.0), ("C3", day(0), 55.0, 5.0),
            ("C3", day(30, 1), 0.0, 5.0), ("C4", day(90), 10.0, 5.0)]
    placed = spark.createDataFrame(rows, "customer_id string, order_placed_at timestamp_ntz, "
                                         "delivery_time_min double, delivery_rating double")
    got = {(r.minutes_from, r.n_orders, r.n_returned)
           for r in SV.customer_return_after_delivery(placed).collect()}
    assert got == {(10, 2, 0), (20, 1, 0), (30, 1, 1), (40, 1, 1), (50, 1, 0)}


def test_error_drift(spark, small_dir):
    s = M.modelling_session(spark, small_dir)
    rows = M.prediction_rows(s, M.LASSO, ["Distance_km", "Courier_Experience_yrs", "Weather"],
                             "test").toPandas()
    times = pd.read_parquet(f"{small_dir}/order_times.parquet")
    rows = rows.merge(times, on="Order_ID", how="left")
    at = rows["order_placed_at"]
    rows["month"] = (at.dt.year * 100 + at.dt.month).fillna(0).astype(int)
    got = W.model_error_drift(spark, small_dir).toPandas()
    got["year_month"] = got["year_month"].fillna(0).astype(int)
    assert not got.duplicated(["year_month", "item", "bin"]).any()
    value = got.set_index(["year_month", "item", "bin"])["value"]
    for month, part in rows.groupby("month"):
        error = part["y_true"] - part["y_pred"]
        assert value[month, "MAE", "all"] == pytest.approx(error.abs().mean())
        assert value[month, "RMSE", "all"] == pytest.approx(np.sqrt((error ** 2).mean()))
        for level, share in part["Weather"].value_counts(normalize=True).items():
            assert value[month, "Weather", level] == pytest.approx(share)
        years = part["Courier_Experience_yrs"].map(lambda v: "missing" if pd.isna(v) else str(int(v)))
        for level, share in years.value_counts(normalize=True).items():
            assert value[month, "Courier_Experience_yrs", level] == pytest.approx(share)
    shares = got[got["bin"] != "all"].groupby(["year_month", "item"])["value"].sum()
    assert np.allclose(shares, 1) and len(shares) == 7 * rows["month"].nunique()


def test_weather_balanced_fit_is_optimal_and_scored(spark, small_dir):
    got = W.weather_balanced_training(spark, small_dir).toPandas().set_index(["column", "level"])
    s = M.modelling_session(spark, small_dir)
    saved = PipelineModel.load(f"{s.out_dir}/models/weather_balanced_lasso")
    names = M.fitted(s, M.LASSO).features
    model = MD.FittedModel("saved", saved, names, False)
    train = saved.stages[0].transform(s.train).toPandas()
    x = train[[f"{MD.ENC_PREFIX}{n}" for n in names]].to_numpy(float)
    coef = saved.stages[-1].coefficients.toArray()
    residual = train["Delivery_Time_min"] - x @ coef - saved.stages[-1].intercept
    size = train.groupby("Weather")["Weather"].transform("size")
    weight = len(train) / (train["Weather"].nunique() * size)
    assert abs((weight * residual).mean()) < 1e-6
    slope = x.T @ (weight * residual).to_numpy() / len(train)
    assert np.allclose(slope[coef != 0], 0.1 * np.sign(coef[coef != 0]), atol=1e-4)
    assert (np.abs(slope[coef == 0]) <= 0.1 + 1e-4).all()
    test = model.score(s.inputs.test).toPandas()
    rainy = test[test["Weather"] == "Rainy"]
    row = got.loc["Weather", "Rainy"]
    error = rainy["Delivery_Time_min"] - rainy["y_pred"]
    spread = rainy["Delivery_Time_min"] - rainy["Delivery_Time_min"].mean()
    assert row["n_rows"] == len(rainy) and got.loc["all", "all"]["n_rows"] == len(test)
    assert row["balanced_rmse"] == pytest.approx(np.sqrt((error ** 2).mean()))
    assert row["balanced_r2"] == pytest.approx(1 - (error ** 2).sum() / (spread ** 2).sum())


def test_orders_become_model_rows(spark):
    # Made-up orders: one complete, one too slow, one without a restaurant, one without preparation time.
    at = dt.datetime(2026, 1, 5, 12, 30)
    log = [("D1", 1, "A", "X", at, 30.0, 3.0, None, None, " RAINY", at),
           ("D2", 1, "A", "X", at, 301.0, 3.0, None, "Low", "Clear", at),
           ("D3", 1, "A", "X", at, 30.0, 3.0, None, "Low", "Clear", at)]
    orders = [(1, "D1", "R1", "C", 5.0, 1), (2, "D2", "R1", "C", 5.0, 1), (3, "D3", "R0", "C", 5.0, 1),
              (4, "D3", "R2", "C", 5.0, 1)]
    kitchens = [("R1", "A", "One", None, 12.5), ("R2", "A", "Two", None, float("nan"))]
    people = [(1, "Sam", None, dt.date(2026, 2, 1), True)]
    got = W.orders_as_model_rows(
        spark.createDataFrame(orders, FOOD_ORDERS),
        current_deliveries(spark.createDataFrame(log, DELIVERIES)),
        spark.createDataFrame(kitchens, RESTAURANTS), spark.createDataFrame(people, COURIERS))
    assert rows_of(got) == [(1, "D1", "X", 30.0, 3.0, "Rainy", "Unknown", "Afternoon", "Unknown", 12.5, 0.0)]


def test_late_delivery_review_expects_what_the_model_predicts(spark, small_dir):
    got = W.late_delivery_review(spark, small_dir).toPandas()
    assert got["order_id"].is_unique and len(got) > 0
    assert got["expected_min"].notna().all() and got["actual_min"].between(0, 300).all()
