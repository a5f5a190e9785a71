"""Scans of the Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.columns import nan_to_null
from tripcast.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw modelling table, with NaN in its double columns turned into null."""
    return nan_to_null(read_table(spark, tables_dir, "delivery_times"))


def read_report_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name)
            for name in ("deliveries", "food_orders", "restaurants", "couriers")}


def files_state(spark: SparkSession, path: str) -> int:
    """A number that changes when files of a table are added, replaced or removed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime")
                           .cast("decimal(38,0)"))).first()[0]
