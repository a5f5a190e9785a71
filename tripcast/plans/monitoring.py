"""Jobs that watch couriers, areas and the delivery-time model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.columns import nan_to_null
from tripcast.operators import backtests
from tripcast.operators import evaluation as EV
from tripcast.operators import features as FE
from tripcast.operators import models as MD
from tripcast.operators import outliers as O
from tripcast.operators import service as SV
from tripcast.operators.current import current_deliveries
from tripcast.plans.features import prepared_rows
from tripcast.plans.modelling import (LASSO, SEGMENTS, fitted, modelling_session, prediction_rows,
                                      save_model)
from tripcast.session import work_dir
from tripcast.sources.schemas import CATEGORICAL_FEATURES, KEY, NUMERIC_FEATURES, ORDER_TIMES, TARGET
from tripcast.sources.tables import read_report_tables, read_table, table_path


def courier_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.courier_quality_flags(current_deliveries(read_table(spark, tables_dir, "deliveries")),
                                   read_table(spark, tables_dir, "couriers"))


def regional_distance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance ratios of all deliveries; the area means are written as a report of their own.

    Reading that report back tells Spark its size, so that a small one is broadcast and deliveries
    need not be shuffled on a few large areas.
    """
    out = work_dir(spark, "regional_distance_ratio")
    (current_deliveries(read_table(spark, tables_dir, "deliveries"))
     .select("delivery_id", "customer_area", "delivery_distance_km")
     .write.mode("overwrite").parquet(f"{out}/current"))
    current = spark.read.parquet(f"{out}/current")
    O.area_distances(current).write.mode("overwrite").parquet(f"{out}/area_distances")
    return O.regional_distance_ratio(current, spark.read.parquet(f"{out}/area_distances"))


def courier_demand_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries under way at the same time per area, weekday and hour, to plan couriers."""
    return SV.courier_demand_by_hour(current_deliveries(read_table(spark, tables_dir, "deliveries")))


def customer_return_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often customers order again after slow or badly rated deliveries.

    The join of orders and deliveries is written once, since the report reads it three times.
    """
    out = work_dir(spark, "placed_orders")
    SV.placed_orders(read_table(spark, tables_dir, "food_orders"),
                     current_deliveries(read_table(spark, tables_dir, "deliveries"))
                     ).write.mode("overwrite").parquet(out)
    return SV.customer_return_after_delivery(spark.read.parquet(out))


def model_error_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of the lasso and the spread of its features, per month of order time."""
    s = modelling_session(spark, tables_dir)
    test = prediction_rows(s, LASSO, NUMERIC_FEATURES + CATEGORICAL_FEATURES, "test")
    times = spark.read.schema(ORDER_TIMES).parquet(table_path(tables_dir, "order_times"))
    return EV.error_drift(test.join(times, KEY, "left"), NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def weather_balanced_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasso with equal total weight per weather level, against the plain one on test rows."""
    s = modelling_session(spark, tables_dir)
    # One row per level, as in the encoding's vocabulary.
    levels = s.train.groupBy("Weather").count().collect()
    n_rows = sum(r["count"] for r in levels)
    weights = spark.createDataFrame(
        [(r["Weather"], n_rows / (len(levels) * r["count"])) for r in levels],
        "Weather string, weight double")
    balanced = MD.fit_model("weather_balanced_lasso", MD.lasso_regression(0.1).setWeightCol("weight"),
                            s.train.join(weights, "Weather"), s.encoding)
    save_model(s, balanced)
    test = s.split.where(F.col("dataset") == "test")
    plain = fitted(s, LASSO).score(test).withColumnRenamed("y_pred", "plain")
    both = balanced.score(plain).withColumnRenamed("y_pred", "balanced")
    return EV.compare_by_segment(both.withColumn("y_true", F.col(TARGET).cast("double")),
                                 ["plain", "balanced"], SEGMENTS)


def orders_as_model_rows(orders: DataFrame, current: DataFrame, restaurants: DataFrame,
                         couriers: DataFrame) -> DataFrame:
    """Food orders with what the delivery-time model needs; orders that lack some of it are left out."""
    hour = F.hour("order_placed_at")
    days = F.date_diff(F.to_date("order_placed_at"), "hired_date")

    def level(name):
        return F.coalesce(F.initcap(F.trim(F.col(name))), F.lit(FE.UNKNOWN))

    rows = (orders.select("order_id", "delivery_id", "restaurant_id")
            .join(nan_to_null(current), "delivery_id")
            .where("delivery_time_min > 0 AND delivery_time_min <= 300 AND delivery_distance_km > 0")
            .join(nan_to_null(restaurants).where("avg_preparation_time_min IS NOT NULL")
                  .select("restaurant_id", "avg_preparation_time_min"), "restaurant_id")
            .join(couriers.select("delivery_person_id", "hired_date"), "delivery_person_id"))
    return rows.select(
        "order_id", "delivery_id", "customer_area",
        F.col("delivery_time_min").alias("actual_min"),
        F.col("delivery_distance_km").alias("Distance_km"),
        level("weather_condition").alias("Weather"),
        level("traffic_condition").alias("Traffic_Level"),
        F.when(hour.between(6, 11), "Morning").when(hour.between(12, 16), "Afternoon")
        .when(hour.between(17, 21), "Evening").otherwise("Night").alias("Time_of_Day"),
        F.lit(FE.UNKNOWN).alias("Vehicle_Type"),
        F.col("avg_preparation_time_min").alias("Preparation_Time_min"),
        F.greatest(days / 365.25, F.lit(0.0)).alias("Courier_Experience_yrs"))


def late_delivery_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual minutes of each order against those that the saved lasso expects.

    Writes the reviewed orders, and their mean actual and expected minutes per customer area.
    """
    s = modelling_session(spark, tables_dir)
    names = fitted(s, LASSO).features
    saved = MD.FittedModel(LASSO, PipelineModel.load(f"{s.out_dir}/models/{LASSO}"), names, False)
    t = read_report_tables(spark, tables_dir)
    rows = orders_as_model_rows(t["food_orders"], current_deliveries(t["deliveries"]),
                                t["restaurants"], t["couriers"])
    out = work_dir(spark, "late_delivery_review")
    (saved.score(rows)
     .select("order_id", "delivery_id", "customer_area", "actual_min",
             F.col("y_pred").alias("expected_min"))
     .write.mode("overwrite").parquet(f"{out}/orders"))
    reviewed = spark.read.parquet(f"{out}/orders")
    (reviewed.groupBy("customer_area")
     .agg(F.avg("actual_min").alias("mean_actual_min"), F.avg("expected_min").alias("mean_expected_min"))
     .write.mode("overwrite").parquet(f"{out}/areas"))
    return reviewed


def retraining_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly error of a lasso refitted on all earlier orders, and of one fitted before 2025."""
    times = spark.read.schema(ORDER_TIMES).parquet(table_path(tables_dir, "order_times"))
    return backtests.retraining_backtest(prepared_rows(spark, tables_dir), times)


def region_transfer_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error in each customer area of models fitted on all other areas."""
    return backtests.region_transfer_test(
        current_deliveries(read_table(spark, tables_dir, "deliveries")))
