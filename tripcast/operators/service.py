"""How many couriers an area needs, and whether customers come back after a delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import day_number, day_micros
from tripcast.operators.current import CURRENT_DELIVERIES_SQL
from tripcast.operators.outliers import area_key

HOUR = 3_600_000_000
LONGEST_MINUTES = 300


def _plausible_time() -> Column:
    return (F.col("delivery_time_min") > 0) & (F.col("delivery_time_min") <= LONGEST_MINUTES)


def courier_demand_by_hour(current: DataFrame) -> DataFrame:
    """Deliveries under way at the same time, per customer area, weekday and hour.

    ``max_open`` is the largest number at one moment on any date, ``mean_open`` the mean over all
    moments of that weekday's dates. A delivery is cut at full hours, so that starts and ends are
    counted up within one area and one hour of one date, however many deliveries an area has.
    """
    start = day_number("order_placed_at") * 24 * HOUR + day_micros("order_placed_at")
    # Slots are the hours since 1970.
    slots = (current.where(_plausible_time())
             .select(area_key().alias("customer_area"), start.alias("start"),
                     (start + F.round(F.col("delivery_time_min") * 60e6).cast("long")).alias("end"))
             .where("end > start")
             .withColumn("slot", F.explode(F.sequence(F.expr(f"start DIV {HOUR}"),
                                                      F.expr(f"(end - 1) DIV {HOUR}")))))
    begins = F.greatest("start", F.col("slot") * HOUR)
    ends = F.least("end", (F.col("slot") + 1) * HOUR)
    changes = slots.select("customer_area", "slot", F.inline(F.array(
        F.struct(begins.alias("moment"), F.lit(1).alias("change"), (ends - begins).alias("open")),
        F.struct(ends.alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("open")))))
    so_far = Window.partitionBy("customer_area", "slot").orderBy("moment").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # One shuffle serves the sums per moment, the running sums and the sums per slot.
    per_slot = (changes.repartition("customer_area", "slot")
                .groupBy("customer_area", "slot", "moment")
                .agg(F.sum("change").alias("change"), F.sum("open").alias("open"))
                .withColumn("at_once", F.sum("change").over(so_far))
                .groupBy("customer_area", "slot")
                .agg(F.max("at_once").alias("at_once"), F.sum("open").alias("open")))
    day = F.expr("slot DIV 24")
    report = (per_slot
              .groupBy("customer_area", (F.pmod(day + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
                       F.pmod("slot", F.lit(24)).cast("int").alias("hour"))
              .agg(F.max("at_once").alias("max_open"), F.sum("open").alias("open"),
                   F.min(day).alias("first_day"), F.max(day).alias("last_day")))
    # The report has at most 168 rows per area, so one task can find its first and last day.
    whole = Window.partitionBy()
    until = lambda last: F.floor((last - F.col("weekday") + 4) / 7)
    dates = until(F.max("last_day").over(whole)) - until(F.min("first_day").over(whole) - 1)
    return report.select("customer_area", "weekday", "hour", "max_open",
                         (F.col("open") / (dates * HOUR)).alias("mean_open"))


COURIER_DEMAND_BY_HOUR_SQL = f"""
WITH {CURRENT_DELIVERIES_SQL},
used AS (
  SELECT upper(trim(customer_area)) AS customer_area, order_placed_at AS s,
         order_placed_at + to_microseconds(CAST(round(delivery_time_min * 60e6) AS BIGINT)) AS e
  FROM current_deliveries WHERE delivery_time_min > 0 AND delivery_time_min <= 300),
hours AS (
  SELECT customer_area, s AS first_s, e AS last_e,
         unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND),
                                INTERVAL 1 HOUR)) AS h
  FROM used WHERE e > s),
parts AS (SELECT customer_area, h, greatest(first_s, h) AS s, least(last_e, h + INTERVAL 1 HOUR) AS e FROM hours),
counts AS (
  SELECT a.customer_area, a.h, a.s, count(*) AS n
  FROM (SELECT DISTINCT customer_area, h, s FROM parts) a
  JOIN parts b ON a.h = b.h AND a.customer_area IS NOT DISTINCT FROM b.customer_area AND b.s <= a.s AND b.e > a.s
  GROUP BY ALL),
most AS (SELECT customer_area, isodow(h) AS weekday, hour(h) AS hour, max(n) AS max_open FROM counts GROUP BY ALL),
minutes AS (SELECT customer_area, isodow(h) AS weekday, hour(h) AS hour, sum(epoch_us(e) - epoch_us(s)) / 60e6 AS m
            FROM parts GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(CAST(h AS DATE)), max(CAST(h AS DATE)), INTERVAL 1 DAY)) AS d FROM parts),
dates AS (SELECT isodow(d) AS weekday, count(*) AS n FROM days GROUP BY ALL)
SELECT most.customer_area, most.weekday, most.hour, max_open, m / (60 * dates.n) AS mean_open
FROM most JOIN minutes ON most.customer_area IS NOT DISTINCT FROM minutes.customer_area
  AND most.weekday = minutes.weekday AND most.hour = minutes.hour
JOIN dates ON dates.weekday = most.weekday
"""


def placed_orders(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Orders with a delivery: customer, moment, minutes and rating."""
    rating = F.col("delivery_rating")
    return (orders.select("delivery_id", "customer_id")
            .join(current.select("delivery_id", "order_placed_at", "delivery_time_min",
                                 F.when(~F.isnan(rating), rating).alias("delivery_rating")),
                  "delivery_id"))


def customer_return_after_delivery(placed: DataFrame, days: int = 30) -> DataFrame:
    """Share of orders after which the customer ordered again within ``days`` days.

    One row per ten minutes of delivery time and rating. Orders placed in the last ``days`` days are
    left out, as their customers may still return. The next order is found on one row per customer
    and date, so a customer with very many orders stays small.
    """
    span = F.expr(f"INTERVAL '{days}' DAY")
    dated = placed.withColumn("date", F.to_date("order_placed_at"))
    by_date = (dated.groupBy("customer_id", "date")
               .agg(F.min("order_placed_at").alias("first_at"), F.max("order_placed_at").alias("last_at"))
               .withColumn("next_at", F.lead("first_at").over(
                   Window.partitionBy("customer_id").orderBy("date")))
               .drop("first_at"))
    latest = placed.agg(F.max("order_placed_at")).scalar()
    at = F.col("order_placed_at")
    returned = (F.col("last_at") > at) | F.coalesce(F.col("next_at") - at <= span, F.lit(False))
    return (dated.where(_plausible_time() & (latest - at >= span))
            .join(by_date, ["customer_id", "date"])
            .groupBy((F.floor(F.col("delivery_time_min") / 10) * 10).cast("int").alias("minutes_from"),
                     "delivery_rating")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(returned).alias("n_returned"))
            .withColumn("return_share", F.col("n_returned") / F.col("n_orders")))


CUSTOMER_RETURN_AFTER_DELIVERY_SQL = f"""
WITH {CURRENT_DELIVERIES_SQL},
placed AS (
  SELECT o.order_id, o.customer_id, d.order_placed_at AS placed_at, d.delivery_time_min AS minutes,
         CASE WHEN NOT isnan(d.delivery_rating) THEN d.delivery_rating END AS delivery_rating
  FROM food_orders o JOIN current_deliveries d ON o.delivery_id = d.delivery_id),
followed AS (
  SELECT * FROM placed
  WHERE minutes > 0 AND minutes <= 300 AND placed_at <= (SELECT max(placed_at) FROM placed) - INTERVAL 30 DAY),
back AS (
  SELECT DISTINCT a.order_id FROM followed a JOIN placed b
  ON a.customer_id = b.customer_id AND b.placed_at > a.placed_at AND b.placed_at <= a.placed_at + INTERVAL 30 DAY)
SELECT CAST(floor(minutes / 10) * 10 AS INT) AS minutes_from, delivery_rating, count(*) AS n_orders,
       count(back.order_id) AS n_returned, count(back.order_id) / count(*) AS return_share
FROM followed LEFT JOIN back ON followed.order_id = back.order_id
GROUP BY ALL
"""
