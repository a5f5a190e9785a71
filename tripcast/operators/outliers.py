"""Couriers with suspicious records, and distances against those usual in an area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.operators.current import CURRENT_DELIVERIES_SQL


def courier_quality_flags(current: DataFrame, couriers: DataFrame,
                          min_deliveries: int = 50) -> DataFrame:
    """Couriers with deliveries before their hiring date, or with far too many missing ratings.

    Ratings count as missing too often above the mean plus three deviations of the unrated share
    over couriers with ``min_deliveries`` or more. Deliveries are counted per courier and day before
    they meet the courier table, so an account with very many of them joins as a few rows.
    """
    rating = F.col("delivery_rating")
    daily = (current.groupBy("delivery_person_id", F.to_date("order_placed_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("order_placed_at").alias("first_at"),
                  F.count_if(rating.isNull() | F.isnan(rating)).alias("n_unrated")))
    before = F.when(F.col("day") < F.col("hired_date"), F.col("n")).otherwise(0)
    per_courier = (daily
                   .join(couriers.select("delivery_person_id", "name", "hired_date"),
                         "delivery_person_id")
                   .groupBy("delivery_person_id", "name", "hired_date")
                   .agg(F.min("first_at").alias("first_order_at"), F.sum("n").alias("n_deliveries"),
                        F.sum(before).alias("n_before_hire"),
                        (F.sum("n_unrated") / F.sum("n")).alias("unrated_share")))
    enough = F.col("n_deliveries") >= min_deliveries
    limit = per_courier.where(enough).agg(
        F.avg("unrated_share") + 3 * F.stddev_samp("unrated_share")).scalar()
    return (per_courier
            .withColumn("starts_before_hire", F.col("n_before_hire") > 0)
            .withColumn("ratings_missing",
                        F.coalesce(enough & (F.col("unrated_share") > limit), F.lit(False)))
            .where(F.col("starts_before_hire") | F.col("ratings_missing")))


COURIER_QUALITY_FLAGS_SQL = f"""
WITH {CURRENT_DELIVERIES_SQL},
per_courier AS (
  SELECT p.delivery_person_id, p.name, p.hired_date, min(d.order_placed_at) AS first_order_at,
         count(*) AS n_deliveries,
         count(*) FILTER (CAST(d.order_placed_at AS DATE) < p.hired_date) AS n_before_hire,
         count(*) FILTER (d.delivery_rating IS NULL OR isnan(d.delivery_rating)) / count(*) AS unrated_share
  FROM couriers p JOIN current_deliveries d ON d.delivery_person_id = p.delivery_person_id
  GROUP BY ALL
),
usual AS (SELECT avg(unrated_share) + 3 * stddev_samp(unrated_share) AS most
          FROM per_courier WHERE n_deliveries >= 50),
flagged AS (
  SELECT per_courier.*, n_before_hire > 0 AS starts_before_hire,
         coalesce(n_deliveries >= 50 AND unrated_share > most, false) AS ratings_missing
  FROM per_courier, usual)
SELECT * FROM flagged WHERE starts_before_hire OR ratings_missing
"""


def area_key(area: str = "customer_area") -> Column:
    """One key for all spellings of an area that differ just in case or outer spaces."""
    return F.upper(F.trim(F.col(area)))


def _usable_distance() -> Column:
    km = F.col("delivery_distance_km")
    return F.when((km > 0) & ~F.isnan(km), km)


def area_distances(current: DataFrame) -> DataFrame:
    """Number of deliveries and their mean distance per customer area."""
    return (current.groupBy(area_key().alias("area"))
            .agg(F.count(F.lit(1)).alias("n_deliveries"), F.avg(_usable_distance()).alias("area_mean_km")))


def regional_distance_ratio(current: DataFrame, areas: DataFrame) -> DataFrame:
    """Each delivery's distance over the mean of its area, as ``area_distances`` gives it."""
    return (current.withColumn("area", area_key())
            .join(areas.select("area", "area_mean_km"), "area", "left")
            .select("delivery_id", "customer_area", "delivery_distance_km", "area_mean_km",
                    (_usable_distance() / F.col("area_mean_km")).alias("distance_ratio")))


REGIONAL_DISTANCE_RATIO_SQL = f"""
WITH {CURRENT_DELIVERIES_SQL},
clean AS (
  SELECT *, upper(trim(customer_area)) AS area,
         CASE WHEN delivery_distance_km > 0 AND NOT isnan(delivery_distance_km)
              THEN delivery_distance_km END AS km
  FROM current_deliveries),
means AS (SELECT area, avg(km) AS area_mean_km FROM clean WHERE area IS NOT NULL GROUP BY area)
SELECT delivery_id, customer_area, delivery_distance_km, area_mean_km, km / area_mean_km AS distance_ratio
FROM clean LEFT JOIN means USING (area)
"""
