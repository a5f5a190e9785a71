"""Tree models of delivery time: forest, boosted trees and symmetric boosted trees.

Each fit includes five-fold cross-validation. The five fold models and the final
model train side by side, so cross-validation takes no further rounds or levels.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import hash_unit32
from tripcast.operators import boosting as B
from tripcast.operators import cell_boosting as CB
from tripcast.operators import evaluation as EV
from tripcast.operators import features as FE
from tripcast.operators import models as MD
from tripcast.sources.schemas import CATEGORICAL_FEATURES, KEY, NATIVE_FEATURES, TARGET

GBT_PARAMS = B.BoostParams(rounds=100, depth=3, learning_rate=0.05, l2=0.0, min_rows=1)
SYMMETRIC_PARAMS = B.BoostParams(rounds=1000, depth=3, learning_rate=0.05, l2=10.0, min_rows=1,
                                 symmetric=True)
# Smoothing weight of the train-mean prior in target statistics.
TS_PRIOR_WEIGHT = 1.0
FINAL = FE.N_FOLDS


@dataclass
class BoostedFitted:
    """A boosted model with the encoding that feeds it; scores raw prepared rows."""

    name: str
    encoding: FE.Encoding
    model: B.BoostedModel
    target_stats: dict | None = None
    features: list[str] = field(default_factory=lambda: list(NATIVE_FEATURES))
    native: bool = True
    cv: dict | None = None

    def inputs(self, rows: DataFrame) -> DataFrame:
        """Native input columns, with target statistics in place of categories if fitted."""
        exprs = self.encoding.native_exprs()
        out = rows.select("*", *[F.expr(e).alias(f"{MD.ENC_PREFIX}{n}") for n, e in exprs])
        if self.target_stats:
            out = with_target_statistics(out, self.target_stats, None)
        return out

    def score(self, rows: DataFrame) -> DataFrame:
        enc_cols = [f"{MD.ENC_PREFIX}{n}" for n in self.features]
        return B.score(self.model, self.inputs(rows)).drop(*enc_cols)

    def save(self, path: str, spark) -> None:
        payload = json.dumps({"name": self.name, "encoding": self.encoding.to_json(),
                              "model": self.model.to_json(), "target_stats": self.target_stats})
        spark.createDataFrame([(payload,)], "payload string").coalesce(1) \
            .write.mode("overwrite").text(path)

    @staticmethod
    def load(path: str, spark) -> "BoostedFitted":
        d = json.loads(spark.read.text(path).first()[0])
        return BoostedFitted(d["name"], FE.Encoding.from_json(d["encoding"]),
                             B.BoostedModel.from_json(d["model"]), d["target_stats"])


# ---------------------------------------------------------------- lockstep rows

def lockstep_rows(train: DataFrame, with_cv: bool = True) -> DataFrame:
    """Each train row once per model it trains: the four fold models that keep it, and the final."""
    folded = FE.kfold_assign(train)
    ids = F.array(*[F.lit(k) for k in range(FE.N_FOLDS)])
    keep = F.filter(ids, lambda k: k != F.col("fold")) if with_cv else F.array()
    return folded.withColumn("model_id", F.explode(F.concat(keep, F.array(F.lit(FINAL)))))


def native_columns(enc: FE.Encoding, rows: DataFrame) -> DataFrame:
    return rows.select("*", *[F.expr(e).alias(f"{MD.ENC_PREFIX}{n}") for n, e in enc.native_exprs()])


# ---------------------------------------------------------------- target statistics

def fit_target_statistics(rows: DataFrame) -> dict:
    """Per model, category index and level: label sum and count, by statistics fold.

    A train row's statistic uses only rows of other statistics folds, so its
    own target never enters its encoding; scoring uses all train rows. The
    table is bounded by models x levels x folds.
    """
    ts_fold = (hash_unit32(f"{FE.SPLIT_SEED}:ts:", F.col(KEY)) % FE.N_FOLDS).cast("int")
    long = rows.withColumn("_ts_fold", ts_fold).select(
        "model_id", "_ts_fold", F.col(TARGET).cast("double").alias("_y"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"),
                                    F.col(f"{MD.ENC_PREFIX}{c}").cast("int").alias("level"))
                           for c in CATEGORICAL_FEATURES])))
    cells = long.groupBy("model_id", "feature", "level", "_ts_fold") \
        .agg(F.sum("_y").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    totals = (rows.withColumn("_ts_fold", ts_fold).groupBy("model_id", "_ts_fold")
              .agg(F.sum(F.col(TARGET).cast("double")).alias("s"), F.count(F.lit(1)).alias("n"))
              .collect())
    # Prior means by "model|fold": all rows for fold -1, else the rows of the other folds.
    priors = {}
    for model_id in {r["model_id"] for r in totals}:
        own = {r["_ts_fold"]: (r["s"], r["n"]) for r in totals if r["model_id"] == model_id}
        s, n = (sum(x[i] for x in own.values()) for i in (0, 1))
        for fold in (-1, *range(FE.N_FOLDS)):
            s_k, n_k = own.get(fold, (0.0, 0))
            priors[f"{model_id}|{fold}"] = (s - s_k) / (n - n_k) if n > n_k else 0.0
    stats: dict = {"prior": priors, "cells": {}}
    for r in cells:
        key = f"{r['model_id']}|{r['feature']}|{r['level']}"
        entry = stats["cells"].setdefault(key, {"s": 0.0, "n": 0, "folds": {}})
        entry["s"] += r["s"]
        entry["n"] += r["n"]
        entry["folds"][str(r["_ts_fold"])] = [r["s"], r["n"]]
    return stats


def statistic_borders(stats: dict, max_bins: int) -> dict[str, list[float]]:
    """Bin borders of the target statistics, halfway between the levels of a category.

    A level's statistics differ a little between folds. Those differences tell nothing about new rows, so
    no border is meant to part them. Categories of more than ``max_bins`` levels get no borders here.
    """
    values: dict[str, set[float]] = {}
    prior = stats["prior"][f"{FINAL}|-1"]
    for key, e in stats["cells"].items():
        model_id, feature, _ = key.split("|")
        if int(model_id) == FINAL:
            values.setdefault(f"{MD.ENC_PREFIX}{feature}", set()).add(
                (e["s"] + TS_PRIOR_WEIGHT * prior) / (e["n"] + TS_PRIOR_WEIGHT))
    ordered = {name: sorted(v) for name, v in values.items() if len(v) <= max_bins}
    return {name: sorted({(a + b) / 2 for a, b in zip(v, v[1:])}) or v for name, v in ordered.items()}


def with_target_statistics(rows: DataFrame, stats: dict, fold_col: str | None,
                           model_col: str | None = None, model_id: int = FINAL) -> DataFrame:
    """Replace each encoded category by its smoothed target mean.

    With ``fold_col`` (training rows) the row's own statistics fold is left
    out; without it (scoring) all train rows count.
    """
    a = TS_PRIOR_WEIGHT
    out = rows
    for c in CATEGORICAL_FEATURES:
        entries = []
        for key, e in stats["cells"].items():
            mid, feat, level = key.split("|")
            if feat != c or (model_col is None and int(mid) != model_id):
                continue
            if fold_col is None:
                prior = stats["prior"][f"{mid}|-1"]
                entries.append(((int(mid), int(level), -1), (e["s"] + a * prior) / (e["n"] + a)))
            else:
                for k in range(FE.N_FOLDS):
                    s_k, n_k = e["folds"].get(str(k), [0.0, 0])
                    prior = stats["prior"][f"{mid}|{k}"]
                    entries.append(((int(mid), int(level), k),
                                    (e["s"] - s_k + a * prior) / (e["n"] - n_k + a)))
        mapping = F.create_map(*[x for (mid, lv, k), v in entries
                                 for x in (F.lit(f"{mid}|{lv}|{k}"), F.lit(float(v)))])
        mid_col = F.col(model_col).cast("string") if model_col else F.lit(str(model_id))
        fold = F.col(fold_col).cast("string") if fold_col else F.lit("-1")
        key = F.concat_ws("|", mid_col, F.col(f"{MD.ENC_PREFIX}{c}").cast("int").cast("string"), fold)
        prior = F.element_at(F.create_map(*[x for k, v in stats["prior"].items()
                                            for x in (F.lit(k), F.lit(float(v)))]),
                             F.concat_ws("|", mid_col, fold))
        out = out.withColumn(f"{MD.ENC_PREFIX}{c}", F.coalesce(F.element_at(mapping, key), prior))
    return out


def with_own_statistics(split: DataFrame) -> DataFrame:
    """Encoded train and test rows with target statistics in place of categories."""
    fold = (hash_unit32(f"{FE.SPLIT_SEED}:ts:", F.col(KEY)) % FE.N_FOLDS).cast("int")
    rows = split.withColumns({"model_id": F.lit(FINAL), "_ts_fold": fold})
    train = rows.where(F.col("dataset") == "train")
    stats = fit_target_statistics(train)
    return with_target_statistics(train, stats, "_ts_fold", model_col="model_id").unionByName(
        with_target_statistics(rows.where(F.col("dataset") != "train"), stats, None))


# ---------------------------------------------------------------- fits

def _cv_means(scored: DataFrame) -> dict:
    """Unweighted mean over folds of each fold's metrics."""
    per_fold = EV.regression_metrics(scored, ["fold"])
    r = per_fold.agg(F.avg("r2").alias("r2"), F.avg("mae").alias("mae"),
                     F.avg("mape").alias("mape"), F.avg("rmse").alias("rmse")).first()
    return r.asDict()


def fit_boosted_family(name: str, train: DataFrame, enc: FE.Encoding, params: B.BoostParams,
                       target_statistics: bool, with_cv: bool = True,
                       max_bins: int = B.MAX_BINS) -> BoostedFitted:
    rows = native_columns(enc, lockstep_rows(train, with_cv))
    stats = None
    if target_statistics:
        stats = fit_target_statistics(rows)
        rows = rows.withColumn("_ts_fold", (hash_unit32(f"{FE.SPLIT_SEED}:ts:", F.col(KEY))
                                            % FE.N_FOLDS).cast("int"))
        rows = with_target_statistics(rows, stats, "_ts_fold", model_col="model_id")
    names = [f"{MD.ENC_PREFIX}{n}" for n in NATIVE_FEATURES]
    categorical = [(n in CATEGORICAL_FEATURES) and not target_statistics for n in NATIVE_FEATURES]
    levels = [len(enc.vocab[n]) if n in CATEGORICAL_FEATURES else 0 for n in NATIVE_FEATURES]
    rows = rows.withColumn("label", F.col(TARGET).cast("double"))
    final_rows = rows.where(F.col("model_id") == FINAL)
    bins = B.fit_bins(final_rows, names, categorical, max_bins, levels,
                      statistic_borders(stats, max_bins) if stats else None)
    n_models = FE.N_FOLDS + 1 if with_cv else 1
    if not with_cv:
        rows = rows.withColumn("model_id", F.lit(0))
    trained = CB.train(rows, bins, [params] * n_models)
    final = trained[-1]
    final.feature_names = list(NATIVE_FEATURES)
    fitted = BoostedFitted(name, enc, final, _restrict_stats(stats, FINAL))
    if with_cv:
        held = FE.kfold_assign(train)
        scored = None
        for k in range(FE.N_FOLDS):
            fold_model = BoostedFitted(name, enc, trained[k], _restrict_stats(stats, k))
            part = fold_model.score(held.where(F.col("fold") == k)).select(
                "fold", F.col(TARGET).cast("double").alias("y_true"), "y_pred")
            scored = part if scored is None else scored.unionByName(part)
        fitted.cv = _cv_means(scored)
    return fitted


def _restrict_stats(stats: dict | None, model_id: int) -> dict | None:
    """Target statistics of one model, renumbered as the scoring model."""
    if stats is None:
        return None
    cells = {}
    for key, e in stats["cells"].items():
        mid, feat, level = key.split("|")
        if int(mid) == model_id:
            cells[f"{FINAL}|{feat}|{level}"] = e
    return {"prior": {f"{FINAL}|-1": stats["prior"][f"{model_id}|-1"]}, "cells": cells}


def fit_boosted(s) -> BoostedFitted:
    return fit_boosted_family("gradient_boosted_trees", s.train, s.encoding, GBT_PARAMS, False)


def fit_symmetric(s) -> BoostedFitted:
    return fit_boosted_family("symmetric_boosted_trees", s.train, s.encoding, SYMMETRIC_PARAMS, True)


def fit_forest(s, num_trees: int = 100, max_depth: int = 5, min_leaf: int = 10,
               with_cv: bool = True) -> MD.FittedModel:
    """Forest on the encoded input; with ``with_cv``, five fold forests grow beside it."""
    estimator = MD.random_forest(num_trees, max_depth, min_leaf)
    if not with_cv:
        return MD.fit_model("random_forest", estimator, s.train, s.encoding)
    folded = FE.kfold_assign(s.train)
    *folds, model = MD.fit_folds("random_forest", estimator, folded, s.encoding, [*range(FE.N_FOLDS), None])
    scored = None
    for k, fold_model in enumerate(folds):
        part = fold_model.score(folded.where(F.col("fold") == k)).select(
            "fold", F.col(TARGET).cast("double").alias("y_true"), "y_pred")
        scored = part if scored is None else scored.unionByName(part)
    model.extras["cv"] = _cv_means(scored)
    return model
