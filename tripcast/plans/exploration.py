"""Exploratory study jobs over the prepared modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import stats as S
from tripcast.plans.features import prepared_rows
from tripcast.session import work_dir


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.numeric_summary(prepared_rows(spark, tables_dir))


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.numeric_summary(prepared_rows(spark, tables_dir), approximate=True, places=None)


def pearson_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.pearson_correlation(prepared_rows(spark, tables_dir))


def contingency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.contingency_table(prepared_rows(spark, tables_dir))


def cramers_v(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.cramers_v(S.contingency_table(prepared_rows(spark, tables_dir)))


def correlation_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.correlation_ratio(prepared_rows(spark, tables_dir))


def association_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.association_matrix(prepared_rows(spark, tables_dir))


def pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.pair_density(prepared_rows(spark, tables_dir))


def run_study(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the numeric summary and pair densities; return the association matrix.

    The prepared rows are written once and every measure reads that table.
    """
    prepared_path = f"{out_dir}/prepared"
    prepared_rows(spark, tables_dir).write.mode("overwrite").parquet(prepared_path)
    prepared = spark.read.parquet(prepared_path)
    S.numeric_summary(prepared).write.mode("overwrite").parquet(f"{out_dir}/numeric_summary")
    S.pair_density(prepared).write.mode("overwrite").parquet(f"{out_dir}/pair_density")
    matrix_path = f"{out_dir}/association_matrix"
    S.association_matrix(prepared).write.mode("overwrite").parquet(matrix_path)
    return spark.read.parquet(matrix_path)


def exploratory_association_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_study(spark, tables_dir, work_dir(spark, "exploratory_study"))
