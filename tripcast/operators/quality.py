"""Data quality counts over the raw tables and row-level checks of model input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.sources.schemas import SCHEMAS

EXPECTED_LEVELS = {
    # Levels the model input expects, compared exactly (case and spaces matter).
    "Weather": ["Clear", "Rainy", "Windy", "Foggy", "Snowy"],
    "Traffic_Level": ["Low", "Medium", "High"],
    "Time_of_Day": ["Morning", "Afternoon", "Evening", "Night"],
    "Vehicle_Type": ["Bike", "Scooter", "Car"],
}
LEVEL_CHECKS = {"Weather": "unknown_weather", "Traffic_Level": "unknown_traffic",
                "Time_of_Day": "unknown_time_of_day", "Vehicle_Type": "unknown_vehicle"}


def _missing(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_checks(name: str, df: DataFrame, declared: T.StructType,
                 value_columns: tuple[str, str] | None = None) -> DataFrame:
    """Repeats, repeated keys, nulls per column, schema drift and implausible values of one table.

    One job: rows are first counted per distinct row (exact repeats collapse,
    map-side), then per first-column value, then summed. Null and value
    counts are weighted by each distinct row's count.
    """
    first = df.columns[0]
    fields = df.schema.fields
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    weighted = [F.sum(F.when(_missing(f), F.col("_c")).otherwise(0)).alias(f"null_{f.name}")
                for f in fields]
    if value_columns:
        t, d = F.col(value_columns[0]), F.col(value_columns[1])
        weighted += [F.sum(F.when(t.isNotNull() & ((t <= 0) | (t > 300)), F.col("_c")).otherwise(0))
                     .alias("implausible_time"),
                     F.sum(F.when(d.isNotNull() & ~F.isnan(d) & (d <= 0), F.col("_c")).otherwise(0))
                     .alias("implausible_distance")]
    per_key = per_row.groupBy(first).agg(F.count(F.lit(1)).alias("_versions"),
                                         F.sum("_c").alias("_rows"), *weighted)
    sums = [F.sum(c).alias(c) for c in per_key.columns if c not in (first, "_versions", "_rows")]
    r = per_key.agg(F.sum("_rows").alias("rows"), F.sum("_versions").alias("distinct_rows"),
                    F.sum(F.when(F.col("_versions") > 1, 1).otherwise(0)).alias("repeated_keys"),
                    *sums).first()
    declared_fields = {(f.name, f.dataType.simpleString()) for f in declared.fields}
    actual_fields = {(f.name, f.dataType.simpleString()) for f in fields}
    out = [(name, "exact_repeats", (r["rows"] or 0) - (r["distinct_rows"] or 0)),
           (name, "repeated_keys", r["repeated_keys"] or 0),
           (name, "schema_drift", len({field for field, _ in declared_fields ^ actual_fields}))]
    out += [(name, f"null_{f.name}", r[f"null_{f.name}"] or 0) for f in fields]
    if value_columns:
        out += [(name, "implausible_time", r["implausible_time"] or 0),
                (name, "implausible_distance", r["implausible_distance"] or 0)]
    return df.sparkSession.createDataFrame(out, "table_name string, check string, n_rows long")


def orphan_count(name: str, check: str, child: DataFrame, key: str, parent: DataFrame,
                 parent_key: str) -> DataFrame:
    """Rows of ``child`` whose key is absent from ``parent``.

    Rows are counted per key before the anti join, so a very common key is one row in it.
    """
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = counts.join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")
    n = missing.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return child.sparkSession.createDataFrame([(name, check, n)],
                                              "table_name string, check string, n_rows long")


def data_quality_report(tables: dict[str, DataFrame], parallel_jobs: int = 4) -> DataFrame:
    """All checks of all tables. The checks are independent Spark jobs, so they are
    submitted from a few driver threads at once and share the executors."""
    value_columns = {"deliveries": ("delivery_time_min", "delivery_distance_km"),
                     "delivery_times": ("Delivery_Time_min", "Distance_km")}
    tasks = [lambda n=n, df=df: table_checks(n, df, SCHEMAS[n], value_columns.get(n))
             for n, df in tables.items()]
    tasks += [
        lambda: orphan_count("food_orders", "orphan_delivery", tables["food_orders"], "delivery_id",
                             tables["deliveries"], "delivery_id"),
        lambda: orphan_count("food_orders", "orphan_restaurant", tables["food_orders"],
                             "restaurant_id", tables["restaurants"], "restaurant_id"),
        lambda: orphan_count("deliveries", "orphan_courier", tables["deliveries"],
                             "delivery_person_id", tables["couriers"], "delivery_person_id"),
    ]
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        parts = list(pool.map(lambda task: task(), tasks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_input_problems(rows: DataFrame) -> DataFrame:
    """Per row: the sorted list of failed checks and whether it passed them all."""
    d, y, exp = F.col("Distance_km"), F.col("Delivery_Time_min"), F.col("Courier_Experience_yrs")
    checks = [
        F.when(d.isNull() | F.isnan(d), F.lit("distance_missing")),
        F.when(~(d.isNull() | F.isnan(d)) & (d <= 0), F.lit("distance_not_positive")),
        F.when(y.isNull(), F.lit("target_missing")),
        F.when(y.isNotNull() & ((y <= 0) | (y > 300)), F.lit("target_out_of_range")),
        F.when(exp.isNotNull() & ~F.isnan(exp) & (exp < 0), F.lit("experience_out_of_range")),
    ]
    for col, check in LEVEL_CHECKS.items():
        levels = F.array(*[F.lit(v) for v in EXPECTED_LEVELS[col]])
        checks.append(F.when(F.col(col).isNotNull() & ~F.array_contains(levels, F.col(col)),
                             F.lit(check)))
    problems = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return rows.select("Order_ID", (F.size(problems) == 0).alias("is_valid"),
                       problems.alias("problems"))


MODEL_INPUT_VALIDATION_SQL = """
WITH checks AS (
  SELECT Order_ID, list_sort(list_filter([
      CASE WHEN Distance_km IS NULL OR isnan(Distance_km) THEN 'distance_missing' END,
      CASE WHEN NOT (Distance_km IS NULL OR isnan(Distance_km)) AND Distance_km <= 0 THEN 'distance_not_positive' END,
      CASE WHEN Delivery_Time_min IS NULL THEN 'target_missing' END,
      CASE WHEN Delivery_Time_min <= 0 OR Delivery_Time_min > 300 THEN 'target_out_of_range' END,
      CASE WHEN Courier_Experience_yrs < 0 THEN 'experience_out_of_range' END,
      CASE WHEN Weather NOT IN ('Clear', 'Rainy', 'Windy', 'Foggy', 'Snowy') THEN 'unknown_weather' END,
      CASE WHEN Traffic_Level NOT IN ('Low', 'Medium', 'High') THEN 'unknown_traffic' END,
      CASE WHEN Time_of_Day NOT IN ('Morning', 'Afternoon', 'Evening', 'Night') THEN 'unknown_time_of_day' END,
      CASE WHEN Vehicle_Type NOT IN ('Bike', 'Scooter', 'Car') THEN 'unknown_vehicle' END
    ], lambda x: x IS NOT NULL)) AS problems
  FROM delivery_times
)
SELECT Order_ID, len(problems) = 0 AS is_valid, problems FROM checks
"""
