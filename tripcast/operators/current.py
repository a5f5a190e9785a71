"""Current record of each delivery from its change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep, per delivery_id, the version with the greatest updated_at.

    Versions sharing delivery_id and updated_at are copies, so any one of them
    stands for all. The row_number filter is planned as a window group limit:
    each map task keeps one row per id before the shuffle on delivery_id, and
    the output stays hash-partitioned on delivery_id for later joins.
    """
    latest_first = Window.partitionBy("delivery_id").orderBy(F.col("updated_at").desc())
    return (deliveries
            .withColumn("_version_rank", F.row_number().over(latest_first))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def current_deliveries_since(deliveries: DataFrame, start: Column) -> DataFrame:
    """Current records of the deliveries placed since ``start``.

    Ids with any version placed since then are looked up first, by a filter that reaches the scan.
    Only versions of these ids are then compared, so the rest of the log is not sorted.
    """
    recent = F.col("order_placed_at") >= start
    ids = deliveries.where(recent).select("delivery_id").distinct()
    return current_deliveries(deliveries.join(ids, "delivery_id", "left_semi")).where(recent)


CURRENT_DELIVERIES_SQL = """
current_deliveries AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC) AS version_rank
    FROM deliveries)
  WHERE version_rank = 1
)"""
