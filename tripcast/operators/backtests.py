"""Would a delivery-time model hold up: in later months, and in areas it never saw?

Both tests fit many models on overlapping sets of orders. They read the orders once, keep the sums
of products per month or area (see ``operators.moments``), and fit each model to sums of sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import year_month
from tripcast.operators import features as FE
from tripcast.operators import moments as M
from tripcast.operators.outliers import area_key
from tripcast.sources.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET

EXPERIENCE = "Courier_Experience_yrs"
_MISSING = "experience_missing"


def _encoding(names: list[str], sums: np.ndarray, low: dict, high: dict) -> FE.Encoding:
    """The encoding that the rows behind ``sums`` would be given."""
    place = {n: i for i, n in enumerate(names)}
    one = place[M.ONE]
    known = sums[one, one] - sums[one, place[_MISSING]]
    seen = [n for n in names if sums[one, place[n]] > 0]
    return FE.Encoding({c: M.levels_of(seen, c) for c in CATEGORICAL_FEATURES},
                       sums[one, place[EXPERIENCE]] / known if known else None, low, high)


def _design(names: list[str], encoding: FE.Encoding) -> np.ndarray:
    """Encoded features as weights on the columns ``names``; unknown levels weigh nothing."""
    place = {n: i for i, n in enumerate(names)}
    columns = []
    for c in NUMERIC_FEATURES:
        column, low, high = np.zeros(len(names)), encoding.lo[c], encoding.hi[c]
        if low is not None and high > low:
            column[place[c]] = 1
            column[place[M.ONE]] = -low
            if c == EXPERIENCE:
                column[place[_MISSING]] = encoding.experience_mean
            column /= high - low
        columns.append(column)
    for c in CATEGORICAL_FEATURES:
        for level in encoding.kept_levels(c):
            column = np.zeros(len(names))
            column[place[M.level_name(c, level)]] = 1
            columns.append(column)
    return np.column_stack(columns)


def _ends(values: list, pick) -> float | None:
    known = [v for v in values if v is not None]
    return float(pick(known)) if known else None


def retraining_backtest(prepared: DataFrame, times: DataFrame, first_month: int = 202501,
                        alpha: float = 0.1) -> DataFrame:
    """Monthly error of a lasso that is refitted each month, and of one that is kept.

    ``prepared`` has cleaned orders, ``times`` when each was placed; orders without a time, or
    without a preparation time, take no part. For each month from ``first_month`` on, the refitted
    model learns from all earlier orders; the kept one from those before ``first_month``. Each fit
    has its own encoding. Errors are null where there is nothing to learn from.
    """
    rows = (prepared.join(times.where("order_placed_at IS NOT NULL"), "Order_ID")
            .where("Preparation_Time_min IS NOT NULL")
            .withColumn("year_month", year_month(F.col("order_placed_at"))))
    ranges = rows.groupBy("year_month").agg(*[
        f(c).alias(f"{f.__name__}_{c}") for c in NUMERIC_FEATURES for f in (F.min, F.max)])
    sums = M.moment_entries(
        rows.withColumns({_MISSING: F.col(EXPERIENCE).isNull().cast("double"),
                          EXPERIENCE: F.coalesce(EXPERIENCE, F.lit(0.0))}),
        ["year_month"], [*NUMERIC_FEATURES, _MISSING, TARGET], CATEGORICAL_FEATURES)

    # From here on there is a small matrix per month.
    entries, limits = sums.toPandas(), {r["year_month"]: r for r in ranges.collect()}
    names = sorted({*entries["left"], *entries["right"]})
    months = {month: M.matrix(names, part[["left", "right", "total"]].itertuples(index=False))
              for month, part in entries.groupby("year_month")}

    def fit(before: int):
        earlier = [m for m in months if m < before]
        if not earlier:
            return None
        total = sum(months[m] for m in earlier)
        low, high = ({c: _ends([limits[m][f"{f.__name__}_{c}"] for m in earlier], f)
                      for c in NUMERIC_FEATURES} for f in (min, max))
        design = _design(names, _encoding(names, total, low, high))
        at = names.index(M.ONE), names.index(TARGET)
        return M.lasso(total, design, *at, alpha), design, at, int(round(total[at[0], at[0]]))

    def error(model, month: int) -> float | None:
        return model and M.root_mean_squared_error(model[0], months[month], model[1], *model[2])

    kept, out = fit(first_month), []
    for month in sorted(m for m in months if m >= first_month):
        new = fit(month)
        scored = int(round(months[month][names.index(M.ONE), names.index(M.ONE)]))
        out.append((month, new[3] if new else 0, scored, error(kept, month), error(new, month)))
    return prepared.sparkSession.createDataFrame(
        out, "year_month int, n_train long, n_scored long, fixed_rmse double, retrained_rmse double")


def region_transfer_test(current: DataFrame, most_minutes: float = 300) -> DataFrame:
    """Errors in each customer area of models that learned from all other areas.

    Delivery minutes are predicted from weather, traffic and either the distance in km or the
    distance over the area's mean. ``current`` has one record per delivery. Errors are null when
    no other area has deliveries.
    """
    km, minutes = F.col("delivery_distance_km"), F.col("delivery_time_min")

    def level(name: str):
        # A missing level is one of its own, apart from any text.
        return F.coalesce(F.concat(F.lit("="), F.upper(F.trim(F.col(name)))), F.lit(""))

    scored = F.coalesce((minutes > 0) & (minutes <= most_minutes), F.lit(False))
    rows = (current.where((km > 0) & ~F.isnan(km) & F.col("customer_area").isNotNull())
            .select(area_key().alias("area"), scored.alias("scored"), km.alias("km"),
                    F.when(scored, minutes).otherwise(0.0).alias("minutes"),
                    level("weather_condition").alias("weather"),
                    level("traffic_condition").alias("traffic")))
    entries = M.moment_entries(rows, ["area", "scored"], ["km", "minutes"], ["weather", "traffic"])

    def with_ratio(part: pd.DataFrame) -> pd.DataFrame:
        """Sums of an area's scored rows, with distances over the area's mean as a further column."""
        def total(left: str, right: str) -> float:
            return part.loc[(part["left"] == left) & (part["right"] == right), "total"].sum()

        mean = total(M.ONE, "km") / total(M.ONE, M.ONE)
        own = part[part["scored"]]
        with_km = own[(own["left"] == "km") | (own["right"] == "km")]
        times = (with_km["left"] == "km").astype(int) + (with_km["right"] == "km")
        ratio = with_km.assign(total=with_km["total"] / mean ** times).replace(
            {"left": {"km": "ratio"}, "right": {"km": "ratio"}})
        return pd.concat([own, ratio])[["area", "left", "right", "total"]]

    sums = entries.groupBy("area").applyInPandas(
        with_ratio, "area string, left string, right string, total double")
    sums = sums.persist()
    whole = sums.groupBy("left", "right").agg(F.sum("total").alias("total")).toPandas()
    names = sorted({*whole["left"], *whole["right"]})
    everywhere = M.matrix(names, whole.itertuples(index=False))

    def errors(part: pd.DataFrame) -> pd.DataFrame:
        own = M.matrix(names, part[["left", "right", "total"]].itertuples(index=False))
        one, target = names.index(M.ONE), names.index("minutes")
        others = everywhere - own
        found = {"customer_area": part["area"].iloc[0], "n_rows": int(round(own[one, one]))}
        for distance in ("km", "ratio"):
            features = [i for i, n in enumerate(names)
                        if n == distance or n not in (M.ONE, "minutes", "km", "ratio")]
            design = np.eye(len(names))[:, features]
            found[f"{distance}_rmse"] = None
            if round(others[one, one]) > 0:
                fit = M.least_squares(others, design, one, target)
                found[f"{distance}_rmse"] = M.root_mean_squared_error(fit, own, design, one, target)
        return pd.DataFrame([found])

    return sums.groupBy("area").applyInPandas(
        errors, "customer_area string, n_rows long, km_rmse double, ratio_rmse double")
