"""Report jobs over the delivery tables, and the run that writes all ten."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import reports as R
from tripcast.operators.current import current_deliveries, current_deliveries_since
from tripcast.session import work_dir
from tripcast.sources.tables import read_report_tables, read_table


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_deliveries(read_table(spark, tables_dir, "deliveries"))


def slowest_customer_areas(spark: SparkSession, tables_dir: str,
                           as_of: dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    recent = current_deliveries_since(read_table(spark, tables_dir, "deliveries"),
                                      R.slowest_areas_start(as_of))
    return R.slowest_customer_areas(recent, as_of)


def time_by_area_cuisine_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_report_tables(spark, tables_dir)
    return R.time_by_area_cuisine_traffic(t["food_orders"], current_deliveries(t["deliveries"]),
                                          t["restaurants"])


def fastest_active_couriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.fastest_active_couriers(read_table(spark, tables_dir, "couriers"),
                                     _current(spark, tables_dir))


def top_revenue_area(spark: SparkSession, tables_dir: str,
                     as_of: dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    recent = current_deliveries_since(read_table(spark, tables_dir, "deliveries"),
                                      R.top_revenue_start(as_of))
    return R.top_revenue_area(recent,
                              read_table(spark, tables_dir, "food_orders"), as_of)


def courier_time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.courier_time_trend(_current(spark, tables_dir),
                                read_table(spark, tables_dir, "couriers"))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_customers(read_table(spark, tables_dir, "food_orders"))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_summary(_current(spark, tables_dir))


def courier_dashboard(spark: SparkSession, tables_dir: str,
                      as_of: dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    t = read_report_tables(spark, tables_dir)
    return R.courier_dashboard(current_deliveries(t["deliveries"]), t["couriers"],
                               t["food_orders"], t["restaurants"], as_of)


def weekday_weekend_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_report_tables(spark, tables_dir)
    return R.weekday_weekend_by_area(current_deliveries(t["deliveries"]), t["food_orders"],
                                     t["restaurants"])


def traffic_weather_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_report_tables(spark, tables_dir)
    return R.traffic_weather_summary(current_deliveries(t["deliveries"]), t["food_orders"],
                                     t["restaurants"])


def build_all_reports(current: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten reports with their default parameters, over one current-deliveries table."""
    orders, restaurants, couriers = tables["food_orders"], tables["restaurants"], tables["couriers"]
    return {
        "slowest_customer_areas": R.slowest_customer_areas(current),
        "time_by_area_cuisine_traffic": R.time_by_area_cuisine_traffic(orders, current, restaurants),
        "fastest_active_couriers": R.fastest_active_couriers(couriers, current),
        "top_revenue_area": R.top_revenue_area(current, orders),
        "courier_time_trend": R.courier_time_trend(current, couriers),
        "top_customers": R.top_customers(orders),
        "monthly_summary": R.monthly_summary(current),
        "courier_dashboard": R.courier_dashboard(current, couriers, orders, restaurants),
        "weekday_weekend_by_area": R.weekday_weekend_by_area(current, orders, restaurants),
        "traffic_weather_summary": R.traffic_weather_summary(current, orders, restaurants),
    }


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str,
                  parallel_jobs: int = 4) -> DataFrame:
    """Build all ten reports and write each as its own Parquet table under ``out_dir``.

    Current deliveries are derived once and written as a table, so every
    report reads the deduplicated log instead of re-running the window. Tables
    are written in overwrite mode: a rerun after a stop replaces them.
    """
    tables = read_report_tables(spark, tables_dir)
    current_path = f"{out_dir}/current_deliveries"
    current_deliveries(tables["deliveries"]).write.mode("overwrite").parquet(current_path)
    current = spark.read.parquet(current_path)

    def write(item):
        name, report = item
        path = f"{out_dir}/{name}"
        report.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    # The ten reports are independent jobs over the same inputs; a few driver
    # threads submit them together so they share the executors.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        counts = list(pool.map(write, build_all_reports(current, tables).items()))
    return spark.createDataFrame(counts, "report string, n_rows long")


def delivery_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ten reports into a fresh work folder and return their row counts."""
    return write_reports(spark, tables_dir, work_dir(spark, "delivery_reports"))


def distance_vs_area_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route distances against the means of their areas.

    Current deliveries and means are written first: Spark then knows the size of the means, and
    broadcasts them if small instead of shuffling deliveries on a few large areas.
    """
    out = work_dir(spark, "distance_vs_area_mean")
    (_current(spark, tables_dir).select("delivery_id", "customer_area", "delivery_distance_km")
     .write.mode("overwrite").parquet(f"{out}/current"))
    current = spark.read.parquet(f"{out}/current")
    R.area_mean_distances(current).write.mode("overwrite").parquet(f"{out}/means")
    return R.distance_vs_area_mean(current, spark.read.parquet(f"{out}/means"))
