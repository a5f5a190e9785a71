"""Delivery analytics on Spark.

Reports on couriers, customers, areas and revenue; cleans and encodes the
delivery-time modelling table; trains, scores, evaluates and explains
delivery-time models; and profiles associations between columns. Every job is
a Spark DataFrame plan or a `pyspark.ml` estimator over partitioned data.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
