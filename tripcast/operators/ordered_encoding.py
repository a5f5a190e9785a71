"""Categories encoded by the mean target of earlier rows, in a seeded order.

A row never sees its own target or that of later rows, so a model trained on the encoding cannot read
the target back from it. The order is cut into blocks. Each block's sums per level are added up over
the blocks before it and enter the next block as a row of their own, so that running sums need one
shuffle by block for all categories, and a level that most rows share is spread over all blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import hash_unit32
from tripcast.operators.features import SPLIT_SQL

#: Rows that one block of the order holds, about.
BLOCK_ROWS = 100_000

ORDERED_TARGET_ENCODING_SQL = f"""WITH {SPLIT_SQL},
placed AS (
  SELECT *, row_number() OVER (
           ORDER BY CAST(('0x' || substr(md5('507:order:' || CAST(Order_ID AS VARCHAR)), 1, 8)) AS UBIGINT),
                    Order_ID, Delivery_Time_min, Weather, Traffic_Level, Time_of_Day, Vehicle_Type) AS place
  FROM split WHERE dataset = 'train'
), running AS (
  SELECT *, coalesce(avg(Delivery_Time_min) OVER (
           ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM placed
)
SELECT Order_ID,
       (coalesce(sum(Delivery_Time_min) OVER w, 0) + prior) / (count(*) OVER w + 1) AS Weather,
       (coalesce(sum(Delivery_Time_min) OVER t, 0) + prior) / (count(*) OVER t + 1) AS Traffic_Level,
       (coalesce(sum(Delivery_Time_min) OVER d, 0) + prior) / (count(*) OVER d + 1) AS Time_of_Day,
       (coalesce(sum(Delivery_Time_min) OVER v, 0) + prior) / (count(*) OVER v + 1) AS Vehicle_Type
FROM running
WINDOW w AS (PARTITION BY Weather ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       t AS (PARTITION BY Traffic_Level ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       d AS (PARTITION BY Time_of_Day ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       v AS (PARTITION BY Vehicle_Type ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def ordered_target_encoding(rows: DataFrame, categories: list[str], target: str, key: str,
                            seed: str, prior_weight: float = 1.0,
                            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``key`` and, for each category, the smoothed mean target of earlier rows with the same level.

    Rows are ordered by a hash of ``seed`` and ``key``, then by key, target and levels. The mean of all
    earlier rows counts as ``prior_weight`` rows more; the first row has none and reads 0. Null levels
    are a level of their own. Rows without a target are encoded but add nothing.
    """
    blocks = max(1, -(-rows.count() // block_rows))
    level = [f"level_{i}" for i in range(len(categories))]
    place = F.coalesce(hash_unit32(seed, F.col(key)), F.lit(0))
    placed = rows.select(
        F.col(key).alias("key"), place.alias("place"),
        F.shiftright(place * F.lit(blocks).cast("long"), 32).alias("block"),
        F.col(target).cast("double").alias("total"),
        F.col(target).isNotNull().cast("long").alias("times"),
        *[F.col(c).cast("string").alias(n) for c, n in zip(categories, level)])

    # Category -1 stands for all rows together.
    cells = F.array(F.struct(F.lit(-1).alias("category"), F.lit(None).cast("string").alias("level")),
                    *[F.struct(F.lit(i).alias("category"), F.col(n).alias("level"))
                      for i, n in enumerate(level)])
    sums = placed.select("block", "total", "times", F.inline(cells)).groupBy(
        "category", "level", "block").agg(F.sum("total").alias("total"), F.sum("times").alias("times"))
    before = (Window.partitionBy("category", "level").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = sums.select(
        "category", "level", "block", F.sum("total").over(before).alias("total"),
        F.sum("times").over(before).alias("times")).where("times > 0").select(
        F.lit(-1).cast("long").alias("place"), "block", "total", "times", "category",
        *[F.when(F.col("category") == i, F.col("level")).alias(n) for i, n in enumerate(level)])

    both = placed.unionByName(carried, allowMissingColumns=True).repartition("block")

    def earlier(value: str, category: int, *by: str):
        """Sum over earlier rows of the block and over what earlier blocks hand on for the category."""
        window = (Window.partitionBy("block", *by).orderBy("place", "key", "total", *level)
                  .rowsBetween(Window.unboundedPreceding, -1))
        mine = F.col("category").isNull() | (F.col("category") == category)
        return F.coalesce(F.sum(F.when(mine, F.col(value))).over(window), F.lit(0))

    overall = both.withColumn("prior", F.coalesce(
        F.try_divide(earlier("total", -1), earlier("times", -1)), F.lit(0.0)))
    encoded = [((earlier("total", i, n) + prior_weight * F.col("prior"))
                / (earlier("times", i, n) + prior_weight)).alias(c)
               for i, (c, n) in enumerate(zip(categories, level))]
    return overall.select("category", F.col("key").alias(key), *encoded).where(
        "category IS NULL").drop("category")
