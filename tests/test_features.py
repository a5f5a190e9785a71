"""Cleaning, split and encoding against DuckDB renderings, plus fit isolation."""

import pytest
from pyspark.sql import functions as F

from tripcast.functions.columns import hash_unit32
from tripcast.operators import features as FE
from tripcast.operators import ordered_encoding as OE
from tripcast.plans import features as jobs
from tests.conftest import assert_rows_match, duck, rows_of

CASES = [
    ("filter_implausible", FE.FILTER_IMPLAUSIBLE_SQL),
    ("prepare_data", FE.PREPARE_DATA_SQL),
    ("train_test_split", FE.TRAIN_TEST_SPLIT_SQL),
    ("features_and_target", FE.FEATURES_AND_TARGET_SQL),
    ("kfold_assign", FE.KFOLD_ASSIGN_SQL),
    ("native_categorical_input", FE.NATIVE_CATEGORICAL_INPUT_SQL),
    ("one_hot_encode", FE.ONE_HOT_ENCODE_SQL),
    ("mean_impute", FE.MEAN_IMPUTE_SQL),
    ("min_max_scale", FE.MIN_MAX_SCALE_SQL),
    ("encoded_model_input", FE.ENCODED_MODEL_INPUT_SQL),
    ("ordered_target_encoding", OE.ORDERED_TARGET_ENCODING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feature_step_matches_sql(spark, mid_dir, name, sql):
    df = getattr(jobs, name)(spark, mid_dir)
    expected = duck(mid_dir).sql(sql).fetchall()
    assert df.columns == [d[0] for d in duck(mid_dir).sql(sql).description]
    assert_rows_match(rows_of(df), expected, tol=1e-12)


def test_split_ignores_partitioning(spark, small_dir):
    a = jobs.split_rows(spark, small_dir)
    b = jobs.split_rows(spark, small_dir).repartition(7).orderBy(F.rand(3))
    assert sorted(rows_of(a)) == sorted(rows_of(b))


def test_encoding_ignores_test_rows(spark, small_dir):
    m = jobs.modelling_inputs(spark, small_dir)
    shifted = m.split.withColumn(
        "Distance_km", F.when(F.col("dataset") == "test", F.col("Distance_km") * 100 + 7)
        .otherwise(F.col("Distance_km")))
    enc2 = FE.fit_encoding(shifted.where(F.col("dataset") == "train"))
    assert enc2 == m.encoding


def test_edge_cases_of_encoding(spark):
    # Made-up rows: a level seen only in test, no Unknown level, a constant column.
    rows = [(1, 2.0, "Clear", "Low", "Morning", "Bike", 10, None, 30, "train"),
            (2, 4.0, "Rainy", "Low", "Night", "Car", 10, 2.0, 40, "train"),
            (3, 9.0, "Hail", "Low", "Night", "Car", 10, 4.0, 50, "test")]
    df = spark.createDataFrame(rows, "Order_ID long, Distance_km double, Weather string, "
                                     "Traffic_Level string, Time_of_Day string, Vehicle_Type string, "
                                     "Preparation_Time_min long, Courier_Experience_yrs double, "
                                     "Delivery_Time_min long, dataset string")
    enc = FE.fit_encoding(df.where("dataset = 'train'"))
    assert enc.kept_levels("Weather") == ["Rainy"]
    out = {r["Order_ID"]: r for r in FE.encoded_model_input(df, enc).collect()}
    assert out[3]["Distance_km"] == pytest.approx(3.5)
    assert out[3]["Weather_Rainy"] == 0.0
    assert out[1]["Preparation_Time_min"] == 0.0
    assert out[1]["Courier_Experience_yrs"] == 0.0
    native = {r["Order_ID"]: r for r in FE.native_categorical_input(df, enc).collect()}
    assert native[3]["Weather"] == 2.0
    assert native[1]["Courier_Experience_yrs"] is None


def test_cleaning_boundaries(spark):
    # Made-up rows on each boundary of the plausibility filter.
    nan = float("nan")
    rows = [(1, 2.0, None, "Low", None, "Bike", 10, 1.0, 0),
            (2, 2.0, "Clear", None, "Night", "Car", 10, None, 300),
            (3, 2.0, "Clear", "Low", "Night", "Car", 10, 1.0, 301),
            (4, 2.0, "Clear", "Low", "Night", "Car", 10, 1.0, None),
            (5, 0.0, "Clear", "Low", "Night", "Car", 10, 1.0, 30),
            (6, None, "Clear", "Low", "Night", "Car", 10, 1.0, 30),
            (7, nan, "Clear", "Low", "Night", "Car", 10, 1.0, 30),
            (8, 0.5, " rainy", "Low", "Night", "Car", 10, 1.0, 1),
            (8, 0.5, " rainy", "Low", "Night", "Car", 10, 1.0, 1)]
    from tripcast.functions.columns import nan_to_null
    from tripcast.sources.schemas import DELIVERY_TIMES
    raw = nan_to_null(spark.createDataFrame(rows, DELIVERY_TIMES))
    kept = sorted((r["Order_ID"], r["Weather"], r["Traffic_Level"], r["Courier_Experience_yrs"])
                  for r in FE.prepare_data(raw).collect())
    assert kept == [(2, "Clear", "Unknown", None), (8, " rainy", "Low", 1.0), (8, " rainy", "Low", 1.0)]


def test_ordered_encoding_equals_a_plain_loop(spark):
    rows = [(i, None if i % 11 == 0 else "hot" if i % 3 else f"v{i % 7}", f"w{i % 2}",
             None if i % 13 == 0 else float(i * i % 97)) for i in range(400)]
    rows += [rows[5], rows[5], (None, "hot", "w0", 4.0)]
    table = spark.createDataFrame(rows, "id long, a string, b string, y double").repartition(5)
    places = {r[0]: r[1] or 0 for r in table.select("id", hash_unit32("s:", F.col("id"))).collect()}
    low = lambda value: (value is not None, value)
    expected, total, times = [], {}, {}
    for i, a, b, y in sorted(rows, key=lambda r: (places[r[0]], *map(low, (r[0], r[3], r[1], r[2])))):
        prior = total[()] / times[()] if times.get(()) else 0.0
        levels = [("a", a), ("b", b)]
        expected.append((i, *[(total.get(v, 0) + 2 * prior) / (times.get(v, 0) + 2) for v in levels]))
        for v in [(), *levels]:
            total[v], times[v] = total.get(v, 0) + (y or 0), times.get(v, 0) + (y is not None)
    for block_rows in (7, 1000):
        found = OE.ordered_target_encoding(table, ["a", "b"], "y", "id", "s:", 2.0, block_rows)
        assert_rows_match(rows_of(found), expected, tol=1e-9)
    assert OE.ordered_target_encoding(table.limit(0), ["a", "b"], "y", "id", "s:").count() == 0
