"""Models fitted from sums of products against separate fits on the rows themselves."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripcast.operators import features as FE
from tripcast.operators import models as MD
from tripcast.operators.backtests import region_transfer_test, retraining_backtest
from tripcast.operators.current import current_deliveries
from tripcast.plans.features import prepared_rows
from tripcast.sources.schemas import DELIVERIES, ORDER_TIMES
from tripcast.sources.tables import read_table


@pytest.fixture(scope="module")
def orders(spark):
    folder = tables_dir("sf0.001")
    times = spark.read.schema(ORDER_TIMES).parquet(f"{folder}/order_times.parquet")
    return prepared_rows(spark, folder), times


def test_each_month_equals_a_separate_fit(orders):
    prepared, times = orders
    rows = {r["year_month"]: r for r in retraining_backtest(prepared, times).collect()}
    first = rows[202501]
    assert first["fixed_rmse"] == pytest.approx(first["retrained_rmse"], rel=1e-12)
    dated = prepared.join(times, "Order_ID").withColumn("month", F.date_format("order_placed_at", "yyyyMM"))
    for month, before, column in [(202501, "202501", "retrained_rmse"), (202609, "202609", "retrained_rmse"),
                                  (202609, "202501", "fixed_rmse")]:
        train, scored = dated.where(F.col("month") < before), dated.where(F.col("month") == str(month))
        model = MD.fit_model("lasso", MD.lasso_regression(0.1), train, FE.fit_encoding(train))
        gap = F.col("Delivery_Time_min") - F.col("y_pred")
        error = math.sqrt(model.score(scored).agg(F.avg(gap * gap)).first()[0])
        assert rows[month][column] == pytest.approx(error, rel=1e-6)
        assert rows[month]["n_scored"] == scored.count()
    assert rows[202609]["n_train"] == dated.where(F.col("month") < "202609").count()


def test_later_orders_never_change_a_month(orders):
    prepared, times = orders
    cut = times.where("order_placed_at < '2025-06-01'")
    early = retraining_backtest(prepared, cut).collect()
    assert early == retraining_backtest(prepared, times).where("year_month < 202506").collect()
    assert retraining_backtest(prepared, times.limit(0)).count() == 0
    only = retraining_backtest(prepared, times.where("order_placed_at >= '2026-12-01'")).first()
    assert (only["n_train"], only["fixed_rmse"], only["retrained_rmse"]) == (0, None, None)


def separate_transfer(log: pd.DataFrame) -> dict[str, tuple]:
    """Least squares on the rows of all other areas, one area after another."""
    rows = log[(log.delivery_distance_km > 0) & log.customer_area.notna()].copy()
    rows["area"] = rows.customer_area.str.strip(" ").str.upper()
    rows["ratio"] = rows.delivery_distance_km / rows.groupby("area").delivery_distance_km.transform("mean")
    rows = rows[(rows.delivery_time_min > 0) & (rows.delivery_time_min <= 300)]
    levels = [pd.get_dummies(rows[c].str.strip(" ").str.upper().fillna("none"), dtype=float)
              for c in ("weather_condition", "traffic_condition")]
    out = {}
    for area in rows.area.unique():
        own, found = (rows.area == area).to_numpy(), []
        for distance in ("delivery_distance_km", "ratio"):
            x = np.column_stack([np.ones(len(rows)), rows[distance], *levels])
            y = rows.delivery_time_min.to_numpy()
            weights = np.linalg.lstsq(x[~own], y[~own], rcond=None)[0]
            found.append(float(np.sqrt(np.mean((y[own] - x[own] @ weights) ** 2))))
        out[area] = (int(own.sum()), *found)
    return out


def test_each_area_equals_a_separate_fit(spark):
    current = current_deliveries(read_table(spark, tables_dir("sf0.001"), "deliveries"))
    found = {r[0]: tuple(r)[1:] for r in region_transfer_test(current).collect()}
    expected = separate_transfer(current.toPandas())
    assert found.keys() == expected.keys()
    for area, values in expected.items():
        assert found[area] == pytest.approx(values, rel=1e-7)


def test_transfer_with_odd_areas(spark):
    # Made-up deliveries: spellings of one area, an area without valid times, and a missing area.
    source, at, rows = random.Random(5), None, []
    for i in range(90):
        km = source.uniform(1, 9)
        area = ["North", " north", "South"][i % 3]
        rows.append((f"D{i}", km, area, 5 * km + source.random(), source.choice(["Clear", " CLEAR", None])))
    rows += [("E1", 3.0, "East", 0.0, "Clear"), ("E2", 3.0, None, 20.0, "Clear"), ("E3", 0.0, "South", 9.0, None)]
    table = spark.createDataFrame(
        [(i, 1, "A", area, at, t, km, None, "Low", weather, at) for i, km, area, t, weather in rows],
        DELIVERIES)
    found = {r.customer_area: r for r in region_transfer_test(table).collect()}
    assert {k: r.n_rows for k, r in found.items()} == {"NORTH": 60, "SOUTH": 30}
    assert all(0 < r.km_rmse < 1 for r in found.values())
    alone = region_transfer_test(table.where("customer_area = 'South'")).first()
    assert (alone.n_rows, alone.km_rmse, alone.ratio_rmse) == (30, None, None)
    assert region_transfer_test(table.limit(0)).count() == 0
