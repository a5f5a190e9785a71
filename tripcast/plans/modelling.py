"""Delivery-time modelling jobs: fits, scores, error tables and lasso analyses.

Fitted models are deterministic functions of the input tables, so a session
keeps the ones it has fitted (keyed by table folder and model settings) and
reuses them across jobs instead of refitting; every fitted model is also saved
under the session's work folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tripcast.functions.columns import round_half_even
from tripcast.operators import evaluation as EV
from tripcast.operators import features as FE
from tripcast.operators import models as MD
from tripcast.plans.features import ModellingInputs, modelling_inputs
from tripcast.session import named_dir, work_dir
from tripcast.sources.schemas import KEY, TARGET
from tripcast.sources.tables import files_state, table_path

LINEAR = "linear_regression"
LASSO = "lasso_regression"
FOREST = "random_forest"
BOOSTED = "gradient_boosted_trees"
SYMMETRIC = "symmetric_boosted_trees"
MODEL_NAMES = [LINEAR, LASSO, FOREST, BOOSTED, SYMMETRIC]
SEGMENTS = ["Traffic_Level", "Weather", "Vehicle_Type"]
ALPHAS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


@dataclass
class Session:
    """Inputs and fitted models of one table folder within one Spark application."""

    spark: SparkSession
    tables_dir: str
    inputs: ModellingInputs
    out_dir: str
    models: dict[str, MD.FittedModel] = field(default_factory=dict)

    @property
    def split(self) -> DataFrame:
        return self.inputs.split

    @property
    def train(self) -> DataFrame:
        return self.inputs.train

    @property
    def encoding(self) -> FE.Encoding:
        return self.inputs.encoding


_SESSIONS: dict[tuple[str, str], tuple[int, Session]] = {}


def modelling_session(spark: SparkSession, tables_dir: str) -> Session:
    """The session of a folder; a new one once the files of the modelling table have changed."""
    key = (spark.sparkContext.applicationId, tables_dir)
    state = files_state(spark, table_path(tables_dir, "delivery_times"))
    if key in _SESSIONS and _SESSIONS[key][0] != state:
        _SESSIONS.pop(key)[1].split.unpersist()
    if key not in _SESSIONS:
        inputs = modelling_inputs(spark, tables_dir)
        inputs.split = inputs.split.persist(StorageLevel.MEMORY_AND_DISK)
        _SESSIONS[key] = state, Session(spark, tables_dir, inputs, modelling_dir(spark, tables_dir))
    return _SESSIONS[key][1]


def modelling_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where models and results of the present modelling table lie, for later applications too."""
    state = files_state(spark, table_path(tables_dir, "delivery_times"))
    return named_dir(spark, "modelling", f"{tables_dir.rstrip('/')}@{state}")


def save_model(s: Session, model, name: str | None = None) -> str:
    path = f"{s.out_dir}/models/{name or model.name}"
    if hasattr(model, "pipeline"):
        model.pipeline.write().overwrite().save(path)
    else:
        model.save(path, s.spark)
    return path


def fitted(s: Session, name: str) -> MD.FittedModel:
    """Fit (once per session) and save one of the five models."""
    if name in s.models:
        return s.models[name]
    if name == LINEAR:
        model = MD.fit_model(LINEAR, MD.linear_regression(), s.train, s.encoding)
    elif name == LASSO:
        model = MD.fit_model(LASSO, MD.lasso_regression(0.1), s.train, s.encoding)
    elif name == FOREST:
        from tripcast.plans.trees import fit_forest
        model = fit_forest(s)
    elif name == BOOSTED:
        from tripcast.plans.trees import fit_boosted
        model = fit_boosted(s)
    elif name == SYMMETRIC:
        from tripcast.plans.trees import fit_symmetric
        model = fit_symmetric(s)
    else:
        raise KeyError(name)
    save_model(s, model)
    s.models[name] = model
    return model


def prediction_rows(s: Session, name: str, extra: list[str] | None = None,
                    dataset: str | None = None) -> DataFrame:
    """Predictions of one model; with ``dataset``, only rows of that set are scored."""
    rows = s.split if dataset is None else s.split.where(F.col("dataset") == dataset)
    return MD.predictions_table(fitted(s, name), rows, extra)


def all_predictions(s: Session, names: list[str] = MODEL_NAMES,
                    extra: list[str] | None = None, dataset: str | None = None) -> DataFrame:
    out = None
    for name in names:
        p = prediction_rows(s, name, extra, dataset)
        out = p if out is None else out.unionByName(p)
    return out


def _coefficients_df(s: Session, model: MD.FittedModel) -> DataFrame:
    return s.spark.createDataFrame(MD.coefficient_rows(model), "feature string, coefficient double")


# ---------------------------------------------------------------- single models

def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = modelling_session(spark, tables_dir)
    return _coefficients_df(s, fitted(s, LINEAR))


def lasso_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = modelling_session(spark, tables_dir)
    return _coefficients_df(s, fitted(s, LASSO))


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model scored on its own train and test input; one table written per model and set."""
    s = modelling_session(spark, tables_dir)
    path = f"{s.out_dir}/predictions"
    for name in MODEL_NAMES:
        # Each model replaces only its own (model, dataset) folders.
        (prediction_rows(s, name).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("model", "dataset").parquet(path))
    return spark.read.parquet(path).select("model", "dataset", KEY, "y_true", "y_pred")


# ---------------------------------------------------------------- error tables

def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the least-squares line of delivery time on distance, per dataset."""
    s = modelling_session(spark, tables_dir)
    fit = s.train.agg(F.covar_samp("Distance_km", TARGET).alias("c"),
                      F.var_samp("Distance_km").alias("v"),
                      F.avg("Distance_km").alias("mx"), F.avg(TARGET).alias("my")).first()
    slope = fit["c"] / fit["v"]
    intercept = fit["my"] - slope * fit["mx"]
    scored = s.split.select("dataset", F.col(TARGET).cast("double").alias("y_true"),
                            (F.lit(intercept) + F.lit(slope) * F.col("Distance_km")).alias("y_pred"))
    return EV.regression_metrics(scored, ["dataset"]).drop("n_rows")


REGRESSION_METRICS_SQL = f"WITH {FE.SPLIT_SQL}" + """,
line AS (SELECT regr_slope(Delivery_Time_min, Distance_km) AS b, regr_intercept(Delivery_Time_min, Distance_km) AS a
         FROM split WHERE dataset = 'train'),
scored AS (SELECT dataset, CAST(Delivery_Time_min AS DOUBLE) AS y, a + b * Distance_km AS p FROM split, line)
SELECT dataset,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(y) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
       avg(abs(y - p)) AS mae,
       avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
       sqrt(avg((y - p) * (y - p))) AS rmse
FROM scored GROUP BY dataset
"""


def metrics_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = modelling_session(spark, tables_dir)
    test = all_predictions(s, dataset="test")
    return EV.metrics_by_model(test, MODEL_NAMES)


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = modelling_session(spark, tables_dir)
    summary = EV.model_summary(all_predictions(s), MODEL_NAMES)
    path = f"{s.out_dir}/model_summary"
    summary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy(F.col("Dataset").desc(),
                                            F.array_position(F.array(*[F.lit(m) for m in EV.METRICS]),
                                                             F.col("Metric")))


def r2_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = modelling_session(spark, tables_dir)
    test = all_predictions(s, extra=SEGMENTS, dataset="test")
    return EV.r2_by_segment(test, SEGMENTS)


def mean_r2_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.mean_r2_by_segment(r2_by_segment(spark, tables_dir))


def predicted_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = modelling_session(spark, tables_dir)
    test = prediction_rows(s, LASSO, extra=["Weather", "Traffic_Level", "Vehicle_Type"],
                           dataset="test")
    return EV.predicted_vs_actual(test, ["Weather", "Traffic_Level", "Vehicle_Type"])


# ---------------------------------------------------------------- lasso analyses

def assembled(s: Session, rows: DataFrame) -> DataFrame:
    """Rows through the encoding and assembler stages only (no regressor)."""
    model = fitted(s, LASSO)
    encoded = model.pipeline.stages[0].transform(MD.with_label(rows))
    return model.pipeline.stages[1].transform(encoded)


def validation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test RMSE of the lasso refitted at each alpha."""
    s = modelling_session(spark, tables_dir)
    data = assembled(s, s.split).select("dataset", "features", "label").persist()
    train = data.where(F.col("dataset") == "train")
    rows = []
    for alpha in ALPHAS:
        model = MD.lasso_regression(alpha).fit(train)
        scored = model.transform(data).select("dataset", F.col("label").alias("y_true"), "y_pred")
        m = {r["dataset"]: r["rmse"] for r in EV.regression_metrics(scored, ["dataset"]).collect()}
        rows.append((alpha, m.get("train"), m.get("test")))
    data.unpersist()
    return spark.createDataFrame(rows, "alpha double, train_rmse double, test_rmse double")


def lasso_grid_search_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated RMSE per alpha; the best alpha is refitted and saved."""
    s = modelling_session(spark, tables_dir)
    train = FE.kfold_assign(assembled(s, s.train)).select("features", "label", "fold").persist()
    lasso = MD.lasso_regression(0.1)
    grid = ParamGridBuilder().addGrid(lasso.regParam, ALPHAS).build()
    cv = CrossValidator(estimator=lasso, estimatorParamMaps=grid,
                        evaluator=RegressionEvaluator(labelCol="label", predictionCol="y_pred",
                                                      metricName="rmse"),
                        foldCol="fold", numFolds=FE.N_FOLDS, parallelism=4, collectSubModels=False)
    cv_model = cv.fit(train)
    scores = [(grid[i][lasso.regParam], float(m)) for i, m in enumerate(cv_model.avgMetrics)]
    best = min(m for _, m in scores)
    chosen = max(a for a, m in scores if m <= best + 1e-9)
    refit = MD.fit_model(LASSO, MD.lasso_regression(chosen), s.train, s.encoding)
    save_model(s, refit, f"lasso_grid_search_alpha_{chosen}")
    train.unpersist()
    rows = [(a, m, a == chosen) for a, m in scores]
    return spark.createDataFrame(rows, "alpha double, mean_cv_rmse double, is_selected boolean")


def per_weather_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A lasso per train weather level, on the encoding fitted on all train rows.

    Levels come from the fitted vocabulary (bounded); each fit is a distributed
    job over that level's rows.
    """
    s = modelling_session(spark, tables_dir)
    out = []
    for level in s.encoding.vocab["Weather"]:
        rows = s.train.where(F.col("Weather") == level)
        model = MD.fit_model(LASSO, MD.lasso_regression(0.1), rows, s.encoding)
        save_model(s, model, f"lasso_weather_{quote(level, safe='')}")
        out += [(level, f, c) for f, c in MD.coefficient_rows(model)]
    return spark.createDataFrame(out, "weather string, feature string, coefficient double")


def calibrated_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isotonic map from lasso prediction to delivery time, fitted on rainy train rows."""
    s = modelling_session(spark, tables_dir)
    rainy = prediction_rows(s, LASSO, extra=["Weather"]).where(F.col("Weather") == "Rainy")
    iso = IsotonicRegression(featuresCol="y_pred", labelCol="y_true", predictionCol="y_calibrated",
                             isotonic=True)
    model = iso.fit(rainy.where(F.col("dataset") == "train"))
    model.write().overwrite().save(f"{s.out_dir}/models/rainy_calibration")
    return model.transform(rainy.where(F.col("dataset") == "test")).select(KEY, "y_pred",
                                                                          "y_calibrated")


def prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80% ranges from the 10th and 90th percentile of train residuals per weather level.

    The percentiles are written as a table, so that Spark knows their size and broadcasts them if small.
    """
    s = modelling_session(spark, tables_dir)
    p = prediction_rows(s, LASSO, extra=["Weather"])
    q = (p.where(F.col("dataset") == "train")
         .groupBy("Weather")
         .agg(F.percentile_approx(F.col("y_true") - F.col("y_pred"), [0.1, 0.9], 10_000).alias("q")))
    ranges = f"{work_dir(spark, 'prediction_intervals')}/residual_ranges"
    q.write.mode("overwrite").parquet(ranges)
    q = spark.read.parquet(ranges)
    test = p.where(F.col("dataset") == "test")
    return (test.join(q, "Weather", "left")
            .select(KEY, F.col("Weather").alias("weather"), "y_pred",
                    (F.col("y_pred") + F.col("q")[0]).alias("lower"),
                    (F.col("y_pred") + F.col("q")[1]).alias("upper")))


def coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the two linear models on the encoded features, 3 places; one table per model."""
    s = modelling_session(spark, tables_dir)
    rows = []
    for name in (LINEAR, LASSO):
        rows += [(name, f, c) for f, c in MD.coefficient_rows(fitted(s, name), with_intercept=False)]
    df = spark.createDataFrame(rows, "model string, Feature string, Coefficient double") \
        .withColumn("Coefficient", round_half_even(F.col("Coefficient"), 3))
    df.write.mode("overwrite").partitionBy("model").parquet(f"{s.out_dir}/coefficients")
    return df


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the lasso and forest pipelines, reload them and score test rows with both copies."""
    from pyspark.ml import PipelineModel
    s = modelling_session(spark, tables_dir)
    test = s.split.where(F.col("dataset") == "test")
    out = None
    for name in (LASSO, FOREST):
        model = fitted(s, name)
        path = save_model(s, model, f"roundtrip_{name}")
        loaded = PipelineModel.load(path)
        # One pass: the saved copy scores first, then the reloaded copy scores the same rows.
        first = model.score(test).withColumnRenamed("y_pred", "y_pred_saved")
        second = MD.FittedModel(name, loaded, model.features, model.native).score(first)
        both = second.select(F.lit(name).alias("model"), KEY, "y_pred_saved",
                             F.col("y_pred").alias("y_pred_loaded"))
        out = both if out is None else out.unionByName(both)
    return out
