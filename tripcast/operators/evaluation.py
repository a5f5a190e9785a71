"""Error measures of prediction tables, overall and by segment.

A prediction table has ``model``, ``dataset``, ``Order_ID``, ``y_true`` and
``y_pred``; segment columns may ride along. Every measure is one grouped
aggregate, so adding models, datasets or segments adds groups, not scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import round_half_even, year_month

EPSILON = 2.220446049250313e-16
METRICS = ["R2", "MAE", "MAPE", "RMSE"]


def metric_aggregates() -> list:
    y, p = F.col("y_true"), F.col("y_pred")
    err = y - p
    return [F.count(F.lit(1)).alias("n_rows"),
            F.sum(err * err).alias("ss_res"),
            (F.var_pop(y) * F.count(y)).alias("ss_tot"),
            F.avg(F.abs(err)).alias("mae"),
            F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(EPSILON))).alias("mape"),
            F.sqrt(F.avg(err * err)).alias("rmse")]


def r2_from_sums(ss_res: str = "ss_res") -> F.Column:
    """1 - SS_res / SS_tot; null below 2 rows; for a constant target 1 if exact, else 0."""
    return (F.when(F.col("n_rows") < 2, F.lit(None).cast("double"))
            .when(F.col("ss_tot") == 0, F.when(F.col(ss_res) == 0, 1.0).otherwise(0.0))
            .otherwise(1 - F.col(ss_res) / F.col("ss_tot")))


def regression_metrics(predictions: DataFrame, by: list[str]) -> DataFrame:
    """R2, MAE, MAPE (a fraction) and RMSE per group of ``by``."""
    return (predictions.groupBy(*by).agg(*metric_aggregates())
            .select(*by, "n_rows", r2_from_sums().alias("r2"), "mae", "mape", "rmse"))


def _long_metrics(metrics: DataFrame, keys: list[str]) -> DataFrame:
    stack = F.array(*[F.struct(F.lit(m).alias("Metric"), F.col(m.lower()).alias("value"))
                      for m in METRICS])
    return metrics.select(*keys, F.inline(stack))


def _metric_order() -> F.Column:
    return F.array_position(F.array(*[F.lit(m) for m in METRICS]), F.col("Metric"))


def metrics_by_model(test_predictions: DataFrame, models: list[str]) -> DataFrame:
    """One row per metric, one column per model."""
    long = _long_metrics(regression_metrics(test_predictions, ["model"]), ["model"])
    return (long.groupBy("Metric").pivot("model", models).agg(F.first("value"))
            .orderBy(_metric_order()).select("Metric", *models))


def model_summary(predictions: DataFrame, models: list[str], places: int = 2) -> DataFrame:
    """Train then test rows of each metric, one column per model, rounded half to even."""
    metrics = regression_metrics(predictions, ["dataset", "model"])
    long = (_long_metrics(metrics, ["dataset", "model"])
            .withColumn("Dataset", F.initcap("dataset"))
            .withColumn("value", round_half_even(F.col("value"), places)))
    return (long.groupBy("Dataset", "Metric").pivot("model", models).agg(F.first("value"))
            .orderBy(F.col("Dataset").desc(), _metric_order())
            .select("Dataset", "Metric", *models))


def r2_by_segment(test_predictions: DataFrame, segments: list[str]) -> DataFrame:
    """R2 of each model inside each level of each segment column, about the level's own mean."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in segments])
    long = test_predictions.select("model", "y_true", "y_pred", F.inline(pairs))
    return (long.groupBy("model", "column", "level").agg(*metric_aggregates())
            .select("model", "column", "level", F.col("n_rows").cast("long"),
                    r2_from_sums().alias("r2")))


def mean_r2_by_segment(by_segment: DataFrame) -> DataFrame:
    """Mean over models of the segment R2 (nulls skipped), worst first."""
    return (by_segment.groupBy("column", "level").agg(F.avg("r2").alias("r2"))
            .orderBy(F.col("r2").asc_nulls_last(), "column", "level"))


def predicted_vs_actual(test_predictions: DataFrame, segments: list[str], bins: int = 50) -> DataFrame:
    """Binned counts of (y_true, y_pred) overall and per segment level on one shared range."""
    r = test_predictions.agg(F.least(F.min("y_true"), F.min("y_pred")).alias("lo"),
                             F.greatest(F.max("y_true"), F.max("y_pred")).alias("hi")).first()
    lo, hi = float(r["lo"]), float(r["hi"])
    width = hi - lo

    def bin_of(c):
        if width == 0:
            return F.lit(0)
        return F.least(F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(lo)) / F.lit(width)),
                       F.lit(bins - 1)).cast("int")

    segs = F.array(F.struct(F.lit("all").alias("segment_column"), F.lit("all").alias("level")),
                   *[F.struct(F.lit(c).alias("segment_column"), F.col(c).alias("level"))
                     for c in segments])
    return (test_predictions.select(bin_of("y_true").alias("x_bin"), bin_of("y_pred").alias("y_bin"),
                                    F.inline(segs))
            .groupBy("segment_column", "level", "x_bin", "y_bin")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("range_lo", F.lit(lo)).withColumn("range_hi", F.lit(hi)))


def compare_by_segment(rows: DataFrame, models: list[str], segments: list[str]) -> DataFrame:
    """Means, RMSE and R2 of several predictions of ``y_true``, per segment level and for all rows.

    ``models`` names the prediction columns, which all belong to the same rows.
    """
    levels = F.array(F.struct(F.lit("all").alias("column"), F.lit("all").alias("level")),
                     *[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in segments])
    y = F.col("y_true")
    sums = (rows.select("y_true", *models, F.inline(levels)).groupBy("column", "level")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(y).alias("mean_actual"),
                 (F.var_pop(y) * F.count(y)).alias("ss_tot"),
                 *[F.avg(m).alias(f"{m}_mean") for m in models],
                 *[F.sum((y - F.col(m)) ** 2).alias(f"{m}_ss") for m in models]))
    return sums.select("column", "level", "n_rows", "mean_actual", *[f"{m}_mean" for m in models],
                       *[F.sqrt(F.col(f"{m}_ss") / F.col("n_rows")).alias(f"{m}_rmse") for m in models],
                       *[r2_from_sums(f"{m}_ss").alias(f"{m}_r2") for m in models])


def error_drift(predictions: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """Error measures and feature histograms per month of ``order_placed_at``, in one pass.

    Numbers are binned by whole units, with ``missing`` for null. A histogram row holds the bin's share
    of the month's rows; error rows have the bin ``all``.
    """
    def entry(item, level):
        return F.struct(F.lit(item).cast("string").alias("item"), level.alias("bin"))

    entries = F.array(
        entry(None, F.lit("all")), *[entry(c, F.col(c)) for c in categories],
        *[entry(c, F.coalesce(F.floor(c).cast("string"), F.lit("missing"))) for c in numbers])
    sums = (predictions.select(year_month(F.col("order_placed_at")).alias("year_month"),
                               "y_true", "y_pred", F.inline(entries))
            .groupBy("year_month", "item", "bin").agg(*metric_aggregates())
            .withColumn("r2", r2_from_sums()))
    month = F.sum("n_rows").over(Window.partitionBy("year_month", "item"))
    errors = F.array(*[F.struct(F.lit(m).alias("item"), F.col(m.lower()).alias("value")) for m in METRICS])
    share = F.array(F.struct(F.col("item"), F.col("share").alias("value")))
    return (sums.withColumn("share", F.col("n_rows") / month)
            .select("year_month", "bin", "n_rows",
                    F.inline(F.when(F.col("item").isNull(), errors).otherwise(share)))
            .select("year_month", "item", "bin", "n_rows", "value"))
