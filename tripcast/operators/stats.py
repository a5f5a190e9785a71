"""Exploratory statistics of the prepared modelling table.

Each measure is one pass over the rows whatever the number of column pairs:
pairs are generated inside the row (``explode`` of an array of structs) and
aggregated together, and partial aggregation collapses them map-side because
the groups are bounded by pairs x levels (or pairs x bins), not by rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import round_half_even
from tripcast.sources.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, STUDY_FEATURES, TARGET

NUMERIC_WITH_TARGET = NUMERIC_FEATURES + [TARGET]


# ---------------------------------------------------------------- A1

def exact_medians(rows: DataFrame, cols: list[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """The exact median of each column, without a task that sees all of its values.

    The one or two middle ranks are enclosed between two approximate percentiles. Counting the rows
    below, at and between both shows where a rank lies; the search goes on strictly between them,
    where a small share of the rows is left, until a percentile is the wanted value itself.
    """
    value = {c: F.col(c).cast("double") for c in cols}
    counts = rows.agg(*[F.count(value[c]).alias(c) for c in cols]).first()
    found: dict[tuple[str, int], float] = {}
    # Wanted rank: (lower end, upper end, rank between them, rows between them); ends are outside.
    open_ranks = {(c, rank): (None, None, rank, counts[c])
                  for c in cols if counts[c] for rank in {(counts[c] - 1) // 2, counts[c] // 2}}

    def between(c: str, low: float | None, high: float | None):
        x = value[c]
        inside = x.isNotNull()
        if low is not None:
            inside &= x > F.lit(low)
        if high is not None:
            inside &= x < F.lit(high)
        return F.when(inside, x)

    while open_ranks:
        wanted = list(open_ranks.items())
        percentiles = rows.agg(*[
            F.percentile_approx(between(c, low, high), [
                max((rank + 0.5) / n - 2 / accuracy, 0.0), min((rank + 0.5) / n + 2 / accuracy, 1.0)],
                accuracy).alias(f"p{i}")
            for i, ((c, _), (low, high, rank, n)) in enumerate(wanted)]).first()
        sizes = rows.agg(*[
            F.count_if(test).alias(f"{name}{i}")
            for i, ((c, _), (low, high, _, _)) in enumerate(wanted)
            for x, (first, last) in [(between(c, low, high), percentiles[i])]
            for name, test in [("below", x < first), ("first", x == first),
                               ("inner", (x > first) & (x < last)), ("last", x == last)]]).first()
        for i, (key, (low, high, rank, n)) in enumerate(wanted):
            first, last = percentiles[i]
            edges = [sizes[f"below{i}"], sizes[f"first{i}"], sizes[f"inner{i}"]]
            edges.append(sizes[f"last{i}"] if last > first else 0)
            starts = [sum(edges[:k]) for k in range(5)]
            part = next((k for k in range(4) if starts[k] <= rank < starts[k + 1]), 4)
            del open_ranks[key]
            if part in (1, 3):
                found[key] = first if part == 1 else last
                continue
            low, high = {0: (low, first), 2: (first, last), 4: (last, high)}[part]
            size = n - starts[4] if part == 4 else edges[part]
            open_ranks[key] = (low, high, rank - starts[part], size)
    return {c: (found[c, (counts[c] - 1) // 2] + found[c, counts[c] // 2]) / 2 if counts[c] else None
            for c in cols}


def numeric_summary(prepared: DataFrame, cols: list[str] = NUMERIC_WITH_TARGET,
                    approximate: bool = False, places: int | None = 2) -> DataFrame:
    """Mean, median, sample deviation and mean +/- 3 deviations, one row per column.

    ``approximate`` swaps the exact median, which takes a few more passes, for
    ``percentile_approx`` with rank error below 1%.
    """
    medians = {} if approximate else exact_medians(prepared, cols)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        median = F.percentile_approx(x, 0.5, 10_000) if approximate else F.lit(medians[c])
        aggs += [F.avg(x).alias(f"mean_{c}"), median.cast("double").alias(f"median_{c}"),
                 F.stddev_samp(x).alias(f"std_{c}")]
    wide = prepared.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("Feature"),
                                 F.col(f"mean_{c}").alias("Mean"),
                                 F.col(f"median_{c}").alias("Median"),
                                 F.col(f"std_{c}").alias("Std_Dev")) for c in cols])
    long = wide.select(F.inline(entries))
    long = (long.withColumn("Lower_Bound", F.col("Mean") - 3 * F.col("Std_Dev"))
            .withColumn("Upper_Bound", F.col("Mean") + 3 * F.col("Std_Dev")))
    measures = ["Mean", "Median", "Std_Dev", "Lower_Bound", "Upper_Bound"]
    if places is not None:
        long = long.select("Feature", *[round_half_even(F.col(m), places).alias(m) for m in measures])
    return long.select("Feature", *measures)


# ---------------------------------------------------------------- A2

def pearson_correlation(prepared: DataFrame, cols: list[str] = NUMERIC_WITH_TARGET) -> DataFrame:
    """Pearson r for each unordered pair over rows where both values exist."""
    pairs = list(combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"),
                 F.covar_samp(x, y).alias(f"c{i}"),
                 F.stddev_samp(F.when(both, x)).alias(f"sx{i}"),
                 F.stddev_samp(F.when(both, y)).alias(f"sy{i}")]
    wide = prepared.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        den = F.col(f"sx{i}") * F.col(f"sy{i}")
        # Clamp the rounding error of r at the ends of [-1, 1].
        r = F.when((F.col(f"n{i}") >= 2) & (den > 0),
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"c{i}") / den)))
        entries.append(F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"),
                                F.col(f"n{i}").cast("long").alias("n_pairs"), r.alias("r")))
    return wide.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------- A3

def contingency_table(prepared: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Counts of each observed pair of levels for each unordered pair of columns."""
    pairs = F.array(*[F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"),
                               F.col(a).alias("level_x"), F.col(b).alias("level_y"))
                      for a, b in combinations(cols, 2)])
    return (prepared.select(F.inline(pairs))
            .groupBy("column_x", "column_y", "level_x", "level_y")
            .agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- A4

def cramers_v(contingency: DataFrame) -> DataFrame:
    """Cramér's V per column pair from the contingency counts.

    chi2 = n * (sum o^2 / (row * col) - 1) needs only observed cells. A 2 x 2
    table gets Yates' correction, for which empty cells matter: their share is
    the sum over all four cells of g(e) = max(0, e - 0.5)^2 / e minus the
    observed cells' g(e), and all four expected counts follow from the two
    row and two column totals.
    """
    keys = ["column_x", "column_y"]
    rows = contingency.groupBy(*keys, "level_x").agg(F.sum("n").alias("row_total"))
    cols = contingency.groupBy(*keys, "level_y").agg(F.sum("n").alias("col_total"))
    cells = contingency.join(rows, [*keys, "level_x"]).join(cols, [*keys, "level_y"])
    totals = contingency.groupBy(*keys).agg(F.sum("n").cast("double").alias("n_total"))
    cells = cells.join(totals, keys)
    e = F.col("row_total") * F.col("col_total") / F.col("n_total")
    o = F.col("n").cast("double")
    yates = F.pow(F.greatest(F.abs(o - e) - 0.5, F.lit(0.0)), 2) / e
    empty_share = F.pow(F.greatest(e - 0.5, F.lit(0.0)), 2) / e
    per_pair = cells.groupBy(*keys).agg(
        F.first("n_total").alias("n_total"),
        F.sum(o * o / (F.col("row_total") * F.col("col_total"))).alias("s"),
        F.sum(yates).alias("yates_observed"),
        F.sum(empty_share).alias("g_observed"))
    # A 2 x 2 table has two row totals and two column totals: their min and max.
    margins = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("r"),
                                       F.min("row_total").alias("r1"), F.max("row_total").alias("r2"))
               .join(cols.groupBy(*keys).agg(F.count(F.lit(1)).alias("k"),
                                             F.min("col_total").alias("c1"),
                                             F.max("col_total").alias("c2")), keys))

    def g(row_col, col_col):
        ex = F.col(row_col) * F.col(col_col) / F.col("n_total")
        return F.pow(F.greatest(ex - 0.5, F.lit(0.0)), 2) / ex

    g_all = g("r1", "c1") + g("r1", "c2") + g("r2", "c1") + g("r2", "c2")
    joined = per_pair.join(margins, keys)
    two_by_two = (F.col("r") == 2) & (F.col("k") == 2)
    chi2 = F.when(two_by_two, F.col("yates_observed") + g_all - F.col("g_observed")) \
        .otherwise(F.col("n_total") * (F.col("s") - 1))
    dof = F.least(F.col("r"), F.col("k")) - 1
    v = F.when(dof > 0, F.least(F.lit(1.0),
                                F.sqrt(F.greatest(chi2, F.lit(0.0)) / F.col("n_total") / dof)))
    return joined.select(*keys, v.alias("cramers_v"))


# ---------------------------------------------------------------- A5

def correlation_ratio(prepared: DataFrame, categorical: list[str] = CATEGORICAL_FEATURES,
                      numeric: list[str] = NUMERIC_WITH_TARGET) -> DataFrame:
    """eta = sqrt(between-group SS / total SS) for each categorical x numeric pair.

    One pass: rows are exploded over the categorical columns only, and each
    level gets count, mean and population variance of every numeric column.
    total SS = sum over levels of n * var + between SS.
    """
    levels = F.array(*[F.struct(F.lit(c).alias("categorical"), F.col(c).alias("level"))
                       for c in categorical])
    aggs = []
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    per_level = prepared.select(F.inline(levels), *numeric).groupBy("categorical", "level").agg(*aggs)
    long = per_level.select("categorical", F.inline(F.array(*[
        F.struct(F.lit(c).alias("numeric"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("m"),
                 F.col(f"v{i}").alias("v")) for i, c in enumerate(numeric)]))).where(F.col("n") > 0)
    overall = long.groupBy("categorical", "numeric").agg(
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"))
    parts = (long.join(overall, ["categorical", "numeric"])
             .groupBy("categorical", "numeric")
             .agg(F.sum(F.col("n") * F.pow(F.col("m") - F.col("grand"), 2)).alias("between"),
                  F.sum(F.col("n") * F.col("v")).alias("within")))
    total = F.col("between") + F.col("within")
    eta = F.when(total > 0, F.sqrt(F.least(F.lit(1.0), F.col("between") / total))).otherwise(0.0)
    return parts.select("categorical", "numeric", eta.alias("eta"))


# ---------------------------------------------------------------- A6

def association_matrix(prepared: DataFrame, features: list[str] = STUDY_FEATURES) -> DataFrame:
    """Ordered pairs of the features with Pearson r, Cramér's V or the correlation ratio."""
    numeric = [f for f in features if f in NUMERIC_WITH_TARGET]
    categorical = [f for f in features if f not in numeric]
    pear = pearson_correlation(prepared, numeric).select(
        F.col("column_x").alias("a"), F.col("column_y").alias("b"), F.col("r").alias("value"))
    cv = cramers_v(contingency_table(prepared, categorical)).select(
        F.col("column_x").alias("a"), F.col("column_y").alias("b"), F.col("cramers_v").alias("value"))
    eta = correlation_ratio(prepared, categorical, numeric).select(
        F.col("categorical").alias("a"), F.col("numeric").alias("b"), F.col("eta").alias("value"))
    halves = pear.unionByName(cv).unionByName(eta)
    both = halves.unionByName(halves.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    diagonal = prepared.sparkSession.createDataFrame([(f, f, 1.0) for f in features],
                                                     "a string, b string, value double")
    return (both.unionByName(diagonal)
            .select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "value"))


# ---------------------------------------------------------------- A7

def pair_density(prepared: DataFrame, features: list[str] = STUDY_FEATURES, target: str = TARGET,
                 bins: int = 20) -> DataFrame:
    """Binned counts behind the feature-to-target and feature-to-feature scatter plots."""
    numeric = [c for c in features + [target] if c in NUMERIC_WITH_TARGET]
    # Column ranges are a handful of scalars; they enter the plan as literals.
    ranges = prepared.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in numeric],
                          *[F.max(c).cast("double").alias(f"hi_{c}") for c in numeric]).first()

    def numeric_bin(c: str):
        lo, hi, v = ranges[f"lo_{c}"], ranges[f"hi_{c}"], F.col(c).cast("double")
        if lo is None or hi == lo:
            b = F.lit(0)
        else:
            b = F.least(F.floor(F.lit(float(bins)) * (v - F.lit(lo)) / F.lit(hi - lo)),
                        F.lit(bins - 1))
        return F.when(v.isNotNull(), b.cast("int"))

    # Each column's bin is computed once per row; pairs only reference the results.
    columns = list(dict.fromkeys(features + [target]))
    binned = prepared.select(*[(numeric_bin(c) if c in numeric else F.lit(None).cast("int"))
                               .alias(f"_n{i}") for i, c in enumerate(columns)],
                             *[(F.lit(None).cast("string") if c in numeric else F.col(c))
                               .alias(f"_l{i}") for i, c in enumerate(columns)])
    pos = {c: i for i, c in enumerate(columns)}
    pairs = [(f, target) for f in features] + list(combinations(features, 2))
    entries = [F.struct(F.lit(k).alias("pair"), F.col(f"_n{pos[a]}").alias("xn"),
                        F.col(f"_l{pos[a]}").alias("xl"), F.col(f"_n{pos[b]}").alias("yn"),
                        F.col(f"_l{pos[b]}").alias("yl"))
               for k, (a, b) in enumerate(pairs)]
    x_present = F.col("xn").isNotNull() | F.col("xl").isNotNull()
    y_present = F.col("yn").isNotNull() | F.col("yl").isNotNull()
    # Pairs travel as small integers; their column names are attached after aggregating.
    counts = (binned.select(F.inline(F.array(*entries)))
              .where(x_present & y_present)
              .groupBy("pair", "xn", "xl", "yn", "yl")
              .agg(F.count(F.lit(1)).alias("n")))
    x_names = F.array(*[F.lit(a) for a, _ in pairs])
    y_names = F.array(*[F.lit(b) for _, b in pairs])
    return counts.select(F.element_at(x_names, F.col("pair") + 1).alias("x_column"),
                         F.element_at(y_names, F.col("pair") + 1).alias("y_column"),
                         F.coalesce("xl", F.col("xn").cast("string")).alias("x_bin"),
                         F.coalesce("yl", F.col("yn").cast("string")).alias("y_bin"), "n")


# ---------------------------------------------------------------- DuckDB renderings
# The prepared rows come from ``features.PREPARED_SQL``; pair lists are spelled
# out from the same column orders as above.

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _numeric_summary_sql(median: str) -> str:
    parts = [f"SELECT '{c}' AS Feature, avg({c}) AS m, {median}({c}) AS med, stddev_samp({c}) AS s "
             f"FROM prepared" for c in NUMERIC_WITH_TARGET]
    return f"""SELECT Feature, round_even(m, 2) AS Mean, round_even(med, 2) AS Median, round_even(s, 2) AS Std_Dev,
       round_even(m - 3 * s, 2) AS Lower_Bound, round_even(m + 3 * s, 2) AS Upper_Bound
FROM ({_union(parts)})"""


def _pearson_parts(cols: list[str]) -> list[str]:
    return [f"""SELECT '{a}' AS column_x, '{b}' AS column_y, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0
            THEN greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})))) END AS r
FROM prepared WHERE {a} IS NOT NULL AND {b} IS NOT NULL""" for a, b in combinations(cols, 2)]


def _contingency_parts(cols: list[str]) -> list[str]:
    return [f"SELECT '{a}' AS column_x, '{b}' AS column_y, {a} AS level_x, {b} AS level_y, count(*) AS n "
            f"FROM prepared GROUP BY ALL" for a, b in combinations(cols, 2)]


_CRAMERS_SQL = """cells AS (
  SELECT c.*, sum(n) OVER (PARTITION BY column_x, column_y, level_x) AS rt,
         sum(n) OVER (PARTITION BY column_x, column_y, level_y) AS ct,
         sum(n) OVER (PARTITION BY column_x, column_y) AS nt
  FROM contingency c
),
dims AS (
  SELECT column_x, column_y, count(DISTINCT level_x) AS r, count(DISTINCT level_y) AS k FROM contingency GROUP BY ALL
),
xs AS (SELECT DISTINCT column_x, column_y, level_x, rt FROM cells),
ys AS (SELECT DISTINCT column_x, column_y, level_y, ct FROM cells),
full_cells AS (
  SELECT xs.column_x, xs.column_y, xs.rt, ys.ct, coalesce(c.n, 0) AS n,
         (SELECT max(nt) FROM cells z WHERE z.column_x = xs.column_x AND z.column_y = xs.column_y) AS nt
  FROM xs JOIN ys ON xs.column_x = ys.column_x AND xs.column_y = ys.column_y
  LEFT JOIN contingency c ON c.column_x = xs.column_x AND c.column_y = xs.column_y
       AND c.level_x = xs.level_x AND c.level_y = ys.level_y
),
chi AS (
  SELECT f.column_x, f.column_y, any_value(nt) AS nt, any_value(r) AS r, any_value(k) AS k,
         sum(CASE WHEN r = 2 AND k = 2
                  THEN pow(greatest(abs(n - rt * ct / nt) - 0.5, 0), 2) / (rt * ct / nt)
                  ELSE pow(n - rt * ct / nt, 2) / (rt * ct / nt) END) AS chi2
  FROM full_cells f JOIN dims d ON d.column_x = f.column_x AND d.column_y = f.column_y
  GROUP BY ALL
),
cramers AS (
  SELECT column_x, column_y,
         CASE WHEN least(r, k) - 1 > 0 THEN least(1.0, sqrt(chi2 / nt / (least(r, k) - 1))) END AS cramers_v
  FROM chi
)"""


def _eta_parts(categorical: list[str], numeric: list[str]) -> list[str]:
    return [f"""SELECT '{c}' AS categorical, '{x}' AS numeric,
       CASE WHEN sum(pow({x} - g, 2)) > 0
            THEN sqrt(least(1.0, sum(pow(lm - g, 2)) / sum(pow({x} - g, 2)))) ELSE 0.0 END AS eta
FROM (SELECT {x}, avg({x}) OVER () AS g, avg({x}) OVER (PARTITION BY {c}) AS lm
      FROM prepared WHERE {x} IS NOT NULL)""" for c in categorical for x in numeric]


def _density_parts(features: list[str], target: str) -> list[str]:
    numeric = [c for c in features + [target] if c in NUMERIC_WITH_TARGET]

    def b(c):
        if c not in numeric:
            return c
        return (f"CAST(CASE WHEN (SELECT max({c}) FROM prepared) = (SELECT min({c}) FROM prepared) THEN 0 "
                f"ELSE least(floor(20.0 * ({c} - (SELECT min({c}) FROM prepared)) / "
                f"((SELECT max({c}) FROM prepared) - (SELECT min({c}) FROM prepared))), 19) END AS BIGINT)")
    pairs = [(f, target) for f in features] + list(combinations(features, 2))
    return [f"""SELECT '{a}' AS x_column, '{b_}' AS y_column, CAST({b(a)} AS VARCHAR) AS x_bin,
       CAST({b(b_)} AS VARCHAR) AS y_bin, count(*) AS n
FROM prepared WHERE {a} IS NOT NULL AND {b_} IS NOT NULL GROUP BY ALL""" for a, b_ in pairs]


def _with_prepared(body: str) -> str:
    from tripcast.operators.features import PREPARED_SQL
    return f"WITH {PREPARED_SQL}{body}"


_STUDY_NUMERIC = [f for f in STUDY_FEATURES if f in NUMERIC_WITH_TARGET]
_STUDY_CATEGORICAL = [f for f in STUDY_FEATURES if f not in _STUDY_NUMERIC]

NUMERIC_SUMMARY_SQL = _with_prepared("\n" + _numeric_summary_sql("median"))
PEARSON_CORRELATION_SQL = _with_prepared("\n" + _union(_pearson_parts(NUMERIC_WITH_TARGET)))
CONTINGENCY_TABLE_SQL = _with_prepared("\n" + _union(_contingency_parts(CATEGORICAL_FEATURES)))
CRAMERS_V_SQL = _with_prepared(
    f",\ncontingency AS ({_union(_contingency_parts(CATEGORICAL_FEATURES))}),\n{_CRAMERS_SQL}\n"
    "SELECT * FROM cramers")
CORRELATION_RATIO_SQL = _with_prepared(
    "\n" + _union(_eta_parts(CATEGORICAL_FEATURES, NUMERIC_WITH_TARGET)))
ASSOCIATION_MATRIX_SQL = _with_prepared(
    f",\ncontingency AS ({_union(_contingency_parts(_STUDY_CATEGORICAL))}),\n{_CRAMERS_SQL},\n"
    f"pear AS ({_union(_pearson_parts(_STUDY_NUMERIC))}),\n"
    f"eta AS ({_union(_eta_parts(_STUDY_CATEGORICAL, _STUDY_NUMERIC))}),\n"
    """halves AS (
  SELECT column_x AS a, column_y AS b, r AS value FROM pear
  UNION ALL SELECT column_x, column_y, cramers_v FROM cramers
  UNION ALL SELECT categorical, numeric, eta FROM eta
)
SELECT a AS feature_a, b AS feature_b, value FROM halves
UNION ALL SELECT b, a, value FROM halves
UNION ALL SELECT f, f, 1.0 FROM (VALUES """ + ", ".join(f"('{f}')" for f in STUDY_FEATURES) + ") t(f)")
PAIR_DENSITY_SQL = _with_prepared("\n" + _union(_density_parts(STUDY_FEATURES, TARGET)))
