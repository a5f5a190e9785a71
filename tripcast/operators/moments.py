"""Linear models from sums of products, which add up over any parts of the data.

For each group of rows (a month, an area) one pass collects the sum of every product of two columns:
numbers, a constant one, and an indicator per level of each category. Sums of several groups added
up, or subtracted from the total, are the sums of those rows together. Fitting a model to them and
measuring its error on them needs no rows. A group has about (numbers + levels) squared sums,
whatever its number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The constant column, and the separator between a category and its level in a column's name.
ONE = "1"
_LEVEL = "\x1f"


def level_name(category: str, level: str) -> str:
    return f"{category}{_LEVEL}{level}"


def levels_of(names: Iterable[str], category: str) -> list[str]:
    """Levels of a category among column names, in order."""
    return sorted(n.partition(_LEVEL)[2] for n in names if n.startswith(category + _LEVEL))


def moment_entries(rows: DataFrame, groups: list[str], numbers: list[str],
                   categories: list[str]) -> DataFrame:
    """Sums of products per group: ``groups``, ``left``, ``right``, ``total``, each pair once.

    Neither numbers nor categories may be null. Rows with equal groups and levels are added up
    first, so that the pairs are built from few rows.
    """
    columns = [ONE, *numbers]
    value = {c: F.lit(1.0) if c == ONE else F.col(c).cast("double") for c in columns}
    pairs = [*combinations_with_replacement(range(len(columns)), 2)]
    cells = rows.groupBy(*groups, *categories).agg(*[
        F.sum(value[columns[i]] * value[columns[j]]).alias(f"_{i}_{j}") for i, j in pairs])

    def level(c: str):
        return F.concat(F.lit(c + _LEVEL), F.col(c))

    def entry(left, right, total: str):
        return F.struct(left.alias("left"), right.alias("right"), F.col(total).alias("total"))

    entries = [entry(F.lit(columns[i]), F.lit(columns[j]), f"_{i}_{j}") for i, j in pairs]
    for c in categories:
        entries += [entry(F.lit(n), level(c), f"_0_{i}") for i, n in enumerate(columns)]
        entries.append(entry(level(c), level(c), "_0_0"))
    entries += [entry(level(a), level(b), "_0_0") for a, b in combinations(categories, 2)]
    return (cells.select(*groups, F.inline(F.array(*entries)))
            .groupBy(*groups, "left", "right").agg(F.sum("total").alias("total")))


def matrix(names: list[str], entries: Iterable[tuple[str, str, float]]) -> np.ndarray:
    """The symmetric matrix of sums over ``names``."""
    place = {n: i for i, n in enumerate(names)}
    out = np.zeros((len(names), len(names)))
    for left, right, total in entries:
        i, j = place[left], place[right]
        out[i, j] = out[j, i] = total
    return out


class Fit(NamedTuple):
    """Weights of the design's columns, and the intercept."""

    weights: np.ndarray
    intercept: float


def _centred(sums: np.ndarray, design: np.ndarray, one: int, target: int):
    rows = sums[one, one]
    mean, target_mean = design.T @ sums[:, one] / rows, sums[target, one] / rows
    spread = design.T @ sums @ design / rows - np.outer(mean, mean)
    along = design.T @ sums[:, target] / rows - mean * target_mean
    return mean, target_mean, spread, along


def least_squares(sums: np.ndarray, design: np.ndarray, one: int, target: int) -> Fit:
    """Least squares with intercept; of equally good weights, the shortest.

    ``design`` turns the columns of ``sums`` into features: a column of weights for each.
    """
    mean, target_mean, spread, along = _centred(sums, design, one, target)
    weights = np.linalg.pinv(spread, rcond=1e-10, hermitian=True) @ along
    return Fit(weights, target_mean - mean @ weights)


def lasso(sums: np.ndarray, design: np.ndarray, one: int, target: int, alpha: float,
          tolerance: float = 1e-12, most_passes: int = 100_000) -> Fit:
    """Minimise squared error / (2 rows) + alpha * sum of absolute weights, by coordinate descent."""
    mean, target_mean, spread, along = _centred(sums, design, one, target)
    weights, own = np.zeros(len(along)), np.diag(spread)
    for _ in range(most_passes):
        change = 0.0
        for i in np.flatnonzero(own > 1e-12):
            pull = along[i] - spread[i] @ weights + own[i] * weights[i]
            new = np.sign(pull) * max(abs(pull) - alpha, 0.0) / own[i]
            change, weights[i] = max(change, abs(new - weights[i])), new
        if change < tolerance:
            break
    return Fit(weights, target_mean - mean @ weights)


def root_mean_squared_error(fit: Fit, sums: np.ndarray, design: np.ndarray, one: int,
                            target: int) -> float:
    """Error of a fit on the rows behind ``sums``."""
    gap = design @ fit.weights
    gap[one] += fit.intercept
    gap[target] -= 1
    return float(np.sqrt(max(gap @ sums @ gap, 0.0) / sums[one, one]))
