"""Delivery-time models as ``pyspark.ml`` pipelines that carry their encoding.

A fitted model is a ``PipelineModel`` of three stages: the train-fitted
encoding rendered as a ``SQLTransformer`` (prefixing encoded columns with
``enc_`` so raw columns pass through), a ``VectorAssembler`` and the
regressor. Saving the pipeline saves the encoding with the model, and the
loaded pipeline scores raw prepared rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.operators.features import Encoding
from tripcast.operators.forest import ForestRegressor
from tripcast.sources.schemas import KEY, TARGET

ENC_PREFIX = "enc_"
SEED = 507


def linear_regression(alpha: float = 0.0) -> LinearRegression:
    """Least squares with an intercept (normal equations: one aggregate of X'X)."""
    return LinearRegression(featuresCol="features", labelCol="label", predictionCol="y_pred",
                            solver="normal", regParam=alpha, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True)


def lasso_regression(alpha: float = 0.1) -> LinearRegression:
    """(1/2n) * squared error + alpha * L1, features penalised as given (OWL-QN).

    Spark divides the penalty by the label's deviation internally, so this is
    exactly the unscaled objective; a tight tolerance pins the minimiser.
    """
    return LinearRegression(featuresCol="features", labelCol="label", predictionCol="y_pred",
                            regParam=alpha, elasticNetParam=1.0, standardization=False,
                            fitIntercept=True, maxIter=2000, tol=1e-12)


def random_forest(num_trees: int = 100, max_depth: int = 5, min_leaf: int = 10,
                  max_bins: int = 64) -> ForestRegressor:
    """Bootstrapped squared-error trees considering every feature at every split."""
    return ForestRegressor(featuresCol="features", labelCol="label", predictionCol="y_pred", key=KEY,
                           trees=num_trees, depth=max_depth, min_leaf=min_leaf, max_bins=max_bins, seed=SEED)


def deep_forest(num_trees: int, max_depth: int, min_leaf: int, max_bins: int = 64) -> RandomForestRegressor:
    """The same forest by MLlib, which also grows trees too deep for a histogram of every node at once."""
    return RandomForestRegressor(featuresCol="features", labelCol="label", predictionCol="y_pred",
                                 numTrees=num_trees, maxDepth=max_depth,
                                 minInstancesPerNode=min_leaf, featureSubsetStrategy="all",
                                 subsamplingRate=1.0, bootstrap=True, maxBins=max_bins, seed=SEED,
                                 impurity="variance")


def encoding_stage(enc: Encoding, native: bool) -> SQLTransformer:
    exprs = enc.native_exprs() if native else enc.encoded_exprs()
    items = ", ".join(f"{e} AS `{ENC_PREFIX}{n}`" for n, e in exprs)
    return SQLTransformer(statement=f"SELECT *, {items} FROM __THIS__")


def feature_names(enc: Encoding, native: bool) -> list[str]:
    return [n for n, _ in (enc.native_exprs() if native else enc.encoded_exprs())]


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(TARGET).cast("double"))


@dataclass
class FittedModel:
    name: str
    pipeline: PipelineModel
    features: list[str]
    native: bool
    extras: dict = field(default_factory=dict)

    @property
    def regressor(self):
        return self.pipeline.stages[-1]

    def score(self, rows: DataFrame) -> DataFrame:
        """Raw prepared rows in, the same rows plus ``y_pred`` out."""
        out = self.pipeline.transform(rows)
        return out.drop("features", *[f"{ENC_PREFIX}{n}" for n in self.features])


def input_stages(enc: Encoding, native: bool = False) -> list[Transformer]:
    """The stages that turn prepared rows into feature vectors."""
    return [encoding_stage(enc, native),
            VectorAssembler(inputCols=[f"{ENC_PREFIX}{n}" for n in feature_names(enc, native)],
                            outputCol="features", handleInvalid="keep")]


def fit_model(name: str, estimator: Estimator, train_rows: DataFrame, enc: Encoding,
              native: bool = False) -> FittedModel:
    """Fit ``estimator`` on train rows through the encoding; returns the whole pipeline."""
    pipeline = Pipeline(stages=[*input_stages(enc, native), estimator]).fit(with_label(train_rows))
    return FittedModel(name, pipeline, feature_names(enc, native), native)


def fit_folds(name: str, estimator: ForestRegressor, folded: DataFrame, enc: Encoding,
              left_out: list[int | None]) -> list[FittedModel]:
    """One forest per entry of ``left_out``, fitted side by side without the rows of that ``fold``."""
    stages = input_stages(enc)
    forests = estimator.fit_folds(PipelineModel(stages).transform(with_label(folded)), left_out)
    return [FittedModel(name, PipelineModel([*stages, f]), feature_names(enc, False), False) for f in forests]


def predictions_table(model: FittedModel, split: DataFrame,
                      extra: list[str] | None = None) -> DataFrame:
    """(model, dataset, Order_ID, y_true, y_pred) for every split row, plus ``extra`` columns."""
    scored = model.score(split)
    return scored.select(F.lit(model.name).alias("model"), "dataset", KEY,
                         F.col(TARGET).cast("double").alias("y_true"),
                         F.col("y_pred").cast("double").alias("y_pred"), *(extra or []))


def coefficient_rows(model: FittedModel, with_intercept: bool = True) -> list[tuple[str, float]]:
    reg = model.regressor
    rows = [(n, float(c)) for n, c in zip(model.features, reg.coefficients.toArray())]
    if with_intercept:
        rows.append(("intercept", float(reg.intercept)))
    return rows
