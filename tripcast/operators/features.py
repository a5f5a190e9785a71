"""Cleaning, splitting and encoding of the delivery-time modelling table.

The encoders follow the estimator/model split of ``pyspark.ml``: ``fit_encoding``
reads train rows once (a single aggregate whose result is bounded by the number
of category levels, not by the number of rows) and returns an ``Encoding``
holding the fitted statistics. An ``Encoding`` renders itself as SQL
expressions, so the same definition encodes a DataFrame and becomes a
persistable ``SQLTransformer`` stage saved with each model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import hash_unit32
from tripcast.sources.schemas import (CATEGORICAL_FEATURES, KEY, NATIVE_FEATURES,
                                      NUMERIC_FEATURES, TARGET)

SPLIT_SEED = 507
TEST_SHARE = 0.2
N_FOLDS = 5
UNKNOWN = "Unknown"


# ---------------------------------------------------------------- cleaning

def filter_implausible(raw: DataFrame, target: str = TARGET, distance: str = "Distance_km",
                       max_minutes: float = 300) -> DataFrame:
    """Keep rows with 0 < target <= max_minutes and distance > 0; nulls fail.

    NaN must already be null (see ``functions.columns.nan_to_null``).
    """
    return raw.where((F.col(target) > 0) & (F.col(target) <= max_minutes) & (F.col(distance) > 0))


def fill_unknown(df: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Label missing categories as ``Unknown``."""
    return df.fillna(UNKNOWN, subset=cols)


def prepare_data(raw: DataFrame) -> DataFrame:
    return fill_unknown(filter_implausible(raw))


# ---------------------------------------------------------------- split and folds

def train_test_split(prepared: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
                     key: str = KEY) -> DataFrame:
    """Add ``dataset``: 'test' when the seeded key hash falls below the test share.

    The hash depends only on the key, so the split is the same under any row
    order or partitioning, and repeats of a row land on the same side.
    """
    h = hash_unit32(f"{seed}:", F.col(key))
    return prepared.withColumn(
        "dataset", F.when(h < F.lit(test_share * 2.0 ** 32), "test").otherwise("train"))


def kfold_assign(train: DataFrame, k: int = N_FOLDS, seed: int = SPLIT_SEED,
                 key: str = KEY) -> DataFrame:
    """Add ``fold`` in 0..k-1 from a differently salted key hash."""
    return train.withColumn("fold", (hash_unit32(f"{seed}:fold:", F.col(key)) % k).cast("int"))


def features_and_target(split: DataFrame) -> DataFrame:
    """Key and dataset, the seven features unchanged, and the target as ``label``."""
    return split.select(KEY, "dataset", *NATIVE_FEATURES,
                        F.col(TARGET).cast("double").alias("label"))


# ---------------------------------------------------------------- fitted encoding

def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Encoding:
    """Train statistics behind both model inputs."""

    vocab: dict[str, list[str]]
    experience_mean: float | None
    lo: dict[str, float | None]
    hi: dict[str, float | None]

    # -- one-hot indicators
    def kept_levels(self, col: str) -> list[str]:
        levels = self.vocab[col]
        if UNKNOWN in levels:
            return [v for v in levels if v != UNKNOWN]
        return levels[1:]

    def indicator_names(self) -> list[str]:
        return [f"{c}_{v}" for c in CATEGORICAL_FEATURES for v in self.kept_levels(c)]

    def encoded_feature_names(self) -> list[str]:
        return list(NUMERIC_FEATURES) + self.indicator_names()

    # -- SQL renderings
    def imputed_sql(self) -> str:
        c = _ident("Courier_Experience_yrs")
        if self.experience_mean is None:
            return c
        return f"coalesce({c}, CAST({self.experience_mean!r} AS DOUBLE))"

    def scaled_sql(self, col: str) -> str:
        source = self.imputed_sql() if col == "Courier_Experience_yrs" else _ident(col)
        lo, hi = self.lo[col], self.hi[col]
        if lo is None or hi is None:
            return "CAST(NULL AS DOUBLE)"
        if hi == lo:
            return f"CASE WHEN {source} IS NULL THEN NULL ELSE 0.0D END"
        return f"(CAST({source} AS DOUBLE) - {lo!r}D) / {float(hi - lo)!r}D"

    def indicator_sql(self, col: str, level: str) -> str:
        return f"CASE WHEN {_ident(col)} = {_sql_string(level)} THEN 1.0D ELSE 0.0D END"

    def index_sql(self, col: str) -> str:
        levels = self.vocab[col]
        arr = "array(" + ", ".join(_sql_string(v) for v in levels) + ")" if levels else "array()"
        return (f"CAST(CASE WHEN coalesce(array_position({arr}, {_ident(col)}), 0) = 0 "
                f"THEN {len(levels)} ELSE array_position({arr}, {_ident(col)}) - 1 END AS DOUBLE)")

    def encoded_exprs(self) -> list[tuple[str, str]]:
        exprs = [(c, self.scaled_sql(c)) for c in NUMERIC_FEATURES]
        exprs += [(f"{c}_{v}", self.indicator_sql(c, v))
                  for c in CATEGORICAL_FEATURES for v in self.kept_levels(c)]
        return exprs

    def native_exprs(self) -> list[tuple[str, str]]:
        out = []
        for c in NATIVE_FEATURES:
            out.append((c, self.index_sql(c) if c in CATEGORICAL_FEATURES else _ident(c)))
        return out

    def statement(self, exprs: list[tuple[str, str]], passthrough: list[str]) -> str:
        items = [_ident(c) for c in passthrough] + [f"{e} AS {_ident(n)}" for n, e in exprs]
        return "SELECT " + ", ".join(items) + " FROM __THIS__"

    def encoded_transformer(self, passthrough: list[str]) -> SQLTransformer:
        return SQLTransformer(statement=self.statement(self.encoded_exprs(), passthrough))

    def native_transformer(self, passthrough: list[str]) -> SQLTransformer:
        return SQLTransformer(statement=self.statement(self.native_exprs(), passthrough))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Encoding":
        return Encoding(**json.loads(text))


def fit_encoding(train: DataFrame) -> Encoding:
    """Vocabularies, the experience mean and the numeric ranges, in one pass over train rows."""
    aggs = [F.sort_array(F.collect_set(c)).alias(f"vocab_{c}") for c in CATEGORICAL_FEATURES]
    aggs.append(F.avg("Courier_Experience_yrs").alias("exp_mean"))
    for c in NUMERIC_FEATURES:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = train.agg(*aggs).first()
    return Encoding(
        vocab={c: list(row[f"vocab_{c}"]) for c in CATEGORICAL_FEATURES},
        experience_mean=row["exp_mean"],
        lo={c: (None if row[f"lo_{c}"] is None else float(row[f"lo_{c}"])) for c in NUMERIC_FEATURES},
        hi={c: (None if row[f"hi_{c}"] is None else float(row[f"hi_{c}"])) for c in NUMERIC_FEATURES},
    )


def _apply(df: DataFrame, exprs: list[tuple[str, str]], passthrough: list[str],
           trailing: list[str]) -> DataFrame:
    cols = [F.col(c) for c in passthrough]
    cols += [F.expr(e).alias(n) for n, e in exprs]
    cols += [F.col(c) for c in trailing]
    return df.select(*cols)


def one_hot_encode(split: DataFrame, enc: Encoding) -> DataFrame:
    exprs = [(n, e) for n, e in enc.encoded_exprs() if n not in NUMERIC_FEATURES]
    return _apply(split, exprs, [KEY, "dataset"], [])


def mean_impute(split: DataFrame, enc: Encoding) -> DataFrame:
    return _apply(split, [("Courier_Experience_yrs", enc.imputed_sql())], [KEY, "dataset"], [])


def min_max_scale(split: DataFrame, enc: Encoding) -> DataFrame:
    exprs = [(c, enc.scaled_sql(c)) for c in NUMERIC_FEATURES]
    return _apply(split, exprs, [KEY, "dataset"], [])


def encoded_model_input(split: DataFrame, enc: Encoding) -> DataFrame:
    """Key, dataset, three scaled numbers, the indicators, then the target."""
    return _apply(split, enc.encoded_exprs(), [KEY, "dataset"], [TARGET])


def native_categorical_input(split: DataFrame, enc: Encoding) -> DataFrame:
    """Key, dataset, the seven features with categories as vocabulary indexes, then the target."""
    return _apply(split, enc.native_exprs(), [KEY, "dataset"], [TARGET])


# ---------------------------------------------------------------- DuckDB renderings

PREPARED_SQL = """
prepared AS (
  SELECT Order_ID, Distance_km, coalesce(Weather, 'Unknown') AS Weather,
         coalesce(Traffic_Level, 'Unknown') AS Traffic_Level, coalesce(Time_of_Day, 'Unknown') AS Time_of_Day,
         coalesce(Vehicle_Type, 'Unknown') AS Vehicle_Type, Preparation_Time_min, Courier_Experience_yrs,
         Delivery_Time_min
  FROM (SELECT * REPLACE (CASE WHEN isnan(Distance_km) THEN NULL ELSE Distance_km END AS Distance_km,
                          CASE WHEN isnan(Courier_Experience_yrs) THEN NULL ELSE Courier_Experience_yrs END
                            AS Courier_Experience_yrs)
        FROM delivery_times)
  WHERE Delivery_Time_min > 0 AND Delivery_Time_min <= 300 AND Distance_km > 0
)"""

SPLIT_SQL = PREPARED_SQL + """,
split AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('507:' || CAST(Order_ID AS VARCHAR)), 1, 8)) AS UBIGINT)
                      < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS dataset
  FROM prepared
)"""

FILTER_IMPLAUSIBLE_SQL = """
SELECT * FROM delivery_times
WHERE Delivery_Time_min > 0 AND Delivery_Time_min <= 300 AND Distance_km > 0 AND NOT isnan(Distance_km)
"""

PREPARE_DATA_SQL = f"WITH {PREPARED_SQL}\nSELECT * FROM prepared"

TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_SQL}\nSELECT * FROM split"

FEATURES_AND_TARGET_SQL = f"""WITH {SPLIT_SQL}
SELECT Order_ID, dataset, Distance_km, Weather, Traffic_Level, Time_of_Day, Vehicle_Type,
       Preparation_Time_min, Courier_Experience_yrs, CAST(Delivery_Time_min AS DOUBLE) AS label
FROM split"""

KFOLD_ASSIGN_SQL = f"""WITH {SPLIT_SQL}
SELECT Order_ID,
       CAST(CAST(('0x' || substr(md5('507:fold:' || CAST(Order_ID AS VARCHAR)), 1, 8)) AS UBIGINT) % 5 AS INTEGER)
         AS fold
FROM split WHERE dataset = 'train'"""

_VOCAB_SQL = """,
vocab AS (
  SELECT list_sort(list(DISTINCT Weather)) AS w, list_sort(list(DISTINCT Traffic_Level)) AS t,
         list_sort(list(DISTINCT Time_of_Day)) AS d, list_sort(list(DISTINCT Vehicle_Type)) AS v
  FROM split WHERE dataset = 'train'
)"""

NATIVE_CATEGORICAL_INPUT_SQL = f"""WITH {SPLIT_SQL}{_VOCAB_SQL}
SELECT Order_ID, dataset, Distance_km,
       CAST(coalesce(list_position(w, Weather) - 1, len(w)) AS DOUBLE) AS Weather,
       CAST(coalesce(list_position(t, Traffic_Level) - 1, len(t)) AS DOUBLE) AS Traffic_Level,
       CAST(coalesce(list_position(d, Time_of_Day) - 1, len(d)) AS DOUBLE) AS Time_of_Day,
       CAST(coalesce(list_position(v, Vehicle_Type) - 1, len(v)) AS DOUBLE) AS Vehicle_Type,
       Preparation_Time_min, Courier_Experience_yrs, Delivery_Time_min
FROM split, vocab"""

# Kept indicator levels on these tables: every train level except 'Unknown',
# or except the first level where 'Unknown' never occurs (Vehicle_Type).
_INDICATORS_SQL = """
       CASE WHEN Weather = 'Clear' THEN 1.0 ELSE 0.0 END AS Weather_Clear,
       CASE WHEN Weather = 'Foggy' THEN 1.0 ELSE 0.0 END AS Weather_Foggy,
       CASE WHEN Weather = 'Rainy' THEN 1.0 ELSE 0.0 END AS Weather_Rainy,
       CASE WHEN Weather = 'Snowy' THEN 1.0 ELSE 0.0 END AS Weather_Snowy,
       CASE WHEN Weather = 'Windy' THEN 1.0 ELSE 0.0 END AS Weather_Windy,
       CASE WHEN Traffic_Level = 'High' THEN 1.0 ELSE 0.0 END AS Traffic_Level_High,
       CASE WHEN Traffic_Level = 'Low' THEN 1.0 ELSE 0.0 END AS Traffic_Level_Low,
       CASE WHEN Traffic_Level = 'Medium' THEN 1.0 ELSE 0.0 END AS Traffic_Level_Medium,
       CASE WHEN Time_of_Day = 'Afternoon' THEN 1.0 ELSE 0.0 END AS Time_of_Day_Afternoon,
       CASE WHEN Time_of_Day = 'Evening' THEN 1.0 ELSE 0.0 END AS Time_of_Day_Evening,
       CASE WHEN Time_of_Day = 'Morning' THEN 1.0 ELSE 0.0 END AS Time_of_Day_Morning,
       CASE WHEN Time_of_Day = 'Night' THEN 1.0 ELSE 0.0 END AS Time_of_Day_Night,
       CASE WHEN Vehicle_Type = 'Car' THEN 1.0 ELSE 0.0 END AS Vehicle_Type_Car,
       CASE WHEN Vehicle_Type = 'Scooter' THEN 1.0 ELSE 0.0 END AS Vehicle_Type_Scooter"""

ONE_HOT_ENCODE_SQL = f"""WITH {SPLIT_SQL}
SELECT Order_ID, dataset, {_INDICATORS_SQL}
FROM split"""

_STATS_SQL = """,
stats AS (
  SELECT avg(Courier_Experience_yrs) AS m,
         min(Distance_km) AS lo_d, max(Distance_km) AS hi_d,
         min(Preparation_Time_min) AS lo_p, max(Preparation_Time_min) AS hi_p,
         min(Courier_Experience_yrs) AS lo_e, max(Courier_Experience_yrs) AS hi_e
  FROM split WHERE dataset = 'train'
)"""

MEAN_IMPUTE_SQL = f"""WITH {SPLIT_SQL}{_STATS_SQL}
SELECT Order_ID, dataset, coalesce(Courier_Experience_yrs, m) AS Courier_Experience_yrs
FROM split, stats"""

_SCALED_SQL = """
       CASE WHEN hi_d = lo_d THEN 0.0 ELSE (Distance_km - lo_d) / (hi_d - lo_d) END AS Distance_km,
       CASE WHEN hi_p = lo_p THEN 0.0 ELSE (Preparation_Time_min - lo_p) / (hi_p - lo_p) END
         AS Preparation_Time_min,
       CASE WHEN hi_e = lo_e THEN 0.0 ELSE (coalesce(Courier_Experience_yrs, m) - lo_e) / (hi_e - lo_e) END
         AS Courier_Experience_yrs"""

MIN_MAX_SCALE_SQL = f"""WITH {SPLIT_SQL}{_STATS_SQL}
SELECT Order_ID, dataset, {_SCALED_SQL}
FROM split, stats"""

ENCODED_MODEL_INPUT_SQL = f"""WITH {SPLIT_SQL}{_STATS_SQL}
SELECT Order_ID, dataset, {_SCALED_SQL}, {_INDICATORS_SQL}, Delivery_Time_min
FROM split, stats"""
