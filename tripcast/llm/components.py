"""Connected components of large link tables, and tables written to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripcast.session import work_dir


def written(table: DataFrame, job: str) -> DataFrame:
    """``table`` written as Parquet to the shared work folder and read back.

    Later steps then start from files that outlive any executor.
    """
    folder = work_dir(table.sparkSession, job)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (a, b).

    Alternates two star steps until nothing changes: each node passes its neighbours the smallest
    node it knows, first to larger neighbours, then to smaller ones. Minima are aggregated before
    the shuffle, so a node with very many links costs no more than its rows. Nodes must not be null.
    """
    stars = links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    stars = written(stars, job)
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.union(stars.select("root", "root").distinct())
        before = state
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
                  .distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        stars = written(
            smaller.where("root != least").select(F.col("root").alias("node"), "least")
            .union(least).distinct().toDF("node", "root"), job)
