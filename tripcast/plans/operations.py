"""Operational jobs: typed ingest, merges, round trips, quality checks and batch scoring."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import features as FE
from tripcast.operators import quality as Q
from tripcast.operators.models import ENC_PREFIX, FittedModel
from tripcast.plans import reports as report_jobs
from tripcast.plans.features import modelling_inputs
from tripcast.plans.modelling import LASSO, fitted, modelling_dir, modelling_session
from tripcast.session import named_dir, work_dir
from tripcast.sources import ingest as IN
from tripcast.sources.schemas import DELIVERIES, SCHEMAS
from tripcast.sources.tables import read_delivery_times, table_path


def delivery_times_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "delivery_times_ingest")
    return IN.ingest_delivery_times(spark, table_path(tables_dir, "delivery_times"),
                                    f"{out}/delivery_times")


def deliveries_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.ingest_deliveries(spark, table_path(tables_dir, "deliveries"),
                                work_dir(spark, "deliveries_ingest"))


def deliveries_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current deliveries, merged month by month into a table that later runs go on with."""
    log = spark.read.schema(DELIVERIES).parquet(table_path(tables_dir, "deliveries"))
    return IN.upsert_monthly_batches(spark, log, named_dir(spark, "deliveries_merge", tables_dir))


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly summary as CSV (twice: the second write replaces the first) and read it."""
    summary = report_jobs.monthly_summary(spark, tables_dir)
    path = f"{work_dir(spark, 'csv_roundtrip')}/monthly_summary"
    IN.write_csv(summary, path)
    IN.write_csv(summary, path)
    return IN.read_csv(spark, path, summary.schema).orderBy("year_month")


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded = modelling_inputs(spark, tables_dir).encoded()
    path = f"{work_dir(spark, 'parquet_roundtrip')}/encoded_model_input"
    return IN.parquet_roundtrip(encoded, path, "dataset")


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {n: spark.read.parquet(table_path(tables_dir, n)) for n in SCHEMAS}
    return Q.data_quality_report(tables)


def model_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.model_input_problems(spark.read.parquet(table_path(tables_dir, "delivery_times")))


def score_with_saved_model(pipeline: PipelineModel, rows: DataFrame,
                           quarantine_path: str) -> DataFrame:
    """Check rows, quarantine failures with a reason, and score the rest with a saved pipeline."""
    d = F.col("Distance_km")
    reason = (F.when(d.isNull() | F.isnan(d), "distance_missing")
              .when(d <= 0, "distance_not_positive")
              .when(F.col("Preparation_Time_min").isNull(), "preparation_missing"))
    checked = rows.withColumn("reason", reason)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    passing = FE.fill_unknown(checked.where(F.col("reason").isNull()).drop("reason"))
    names = [c.removeprefix(ENC_PREFIX) for c in pipeline.stages[1].getInputCols()]
    model = FittedModel("saved", pipeline, names, False)
    return model.score(passing).select("Order_ID", F.col("y_pred").alias("predicted_delivery_time_min"))


def delivery_time_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every modelling row with the lasso that a training run has saved, in any application.

    Only where no run has saved one for the present table is it fitted here.
    """
    path = f"{modelling_dir(spark, tables_dir)}/models/{LASSO}"
    try:
        pipeline = PipelineModel.load(path)
    except (AnalysisException, Py4JJavaError):
        pipeline = fitted(modelling_session(spark, tables_dir), LASSO).pipeline
    out = work_dir(spark, "batch_scoring")
    scored = score_with_saved_model(pipeline, read_delivery_times(spark, tables_dir),
                                    f"{out}/quarantine")
    scored.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")
