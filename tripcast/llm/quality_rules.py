"""Quality statistics of texts, and decision lists learned from labelled ones.

Statistics and verdicts are plain Spark expressions. A decision list is learned by sequential
covering: conditions on statistics are added to a rule while they sharpen it on one part of the
labelled texts, cut again while that helps on the other part, and the texts that the rule covers are
set aside before the next rule is sought.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
TRAINING_TEXTS = 20_000
#: Statistics that conditions may use; shares keep rules alike for short and long texts.
FEATURES = ("mean_word_chars", "symbols_per_word", "marks_per_word", "capital_share",
            "repeat_share", "duplicate_line_share")


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with counts of words, symbols, repeated lines and words, and shares made of them.

    Words are runs free of ASCII white space. ``n_repeat_words`` counts the words that lie in a
    three-word window found twice or more in the text. A null text reads as empty, and an empty
    text has zero counts and shares. Columns of ``docs`` with the name of a statistic are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumns({
        "__words": F.array_remove(F.split(text, SPACE_PATTERN), ""),
        "__lines": lines,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "__marks": _count(text, "!?"),
        "__capitals": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
    }).withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__hashes": F.transform("__words", lambda word: F.xxhash64(word)),
    }).withColumn(
        "__windows", F.when(F.size("__hashes") >= 3, F.transform(
            F.slice("__hashes", F.lit(3), F.greatest(F.size("__hashes") - 2, F.lit(0))),
            lambda last, i: F.xxhash64(F.get("__hashes", i), F.get("__hashes", i + 1), last)))
    ).withColumn(
        # Only texts with some repeated window need their windows in order.
        "__sorted", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"),
                           F.sort_array(F.transform("__windows", lambda window, i: F.struct(
                               window.alias("window"), i.alias("at")))))
    ).withColumn(
        "__starts", F.sort_array(F.transform(
            F.filter("__sorted", lambda x, i:
                     x["window"].eqNullSafe(F.get("__sorted", i - 1)["window"])
                     | x["window"].eqNullSafe(F.get("__sorted", i + 1)["window"])),
            lambda x: x["at"]))
    ).withColumn(
        # A window adds its three words, less those that the next repeated window counts itself.
        "n_repeat_words", F.coalesce(F.aggregate(
            F.transform("__starts", lambda at, i: F.least(
                F.lit(3), F.coalesce(F.get("__starts", i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, more: total + more), F.lit(0)).cast("long"))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return docs.withColumns({
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("__marks") / words,
        "capital_share": F.col("__capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.size("__lines"), F.lit(1)),
    }).drop("__words", "__lines", "__marks", "__capitals", "__hashes", "__windows", "__sorted",
            "__starts")


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        own = values[self.feature]
        return own > self.threshold if self.above else own <= self.threshold

    def expression(self) -> Column:
        own = F.col(self.feature)
        return own > self.threshold if self.above else own <= self.threshold


Rule = list[Condition]


def _covers(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    covered = np.ones(size, bool)
    for condition in rule:
        covered &= condition.holds(values)
    return covered


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition of highest information gain for the bad texts, less twice the others covered."""
    base = math.log2(bad.mean())
    best: tuple[float, Condition | None] = (0.0, None)
    for feature, own in values.items():
        order = np.argsort(own, kind="stable")
        own, mine = own[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(own[1:] > own[:-1])
        if not len(cuts):
            continue
        middle = (own[cuts] + own[cuts + 1]) / 2
        for above, hits, all_ in ((False, mine[cuts], cuts + 1),
                                  (True, mine[-1] - mine[cuts], len(own) - cuts - 1)):
            gain = (hits * (np.log2(np.maximum(hits, 1) / all_) - base)) - 2 * (all_ - hits)
            at = int(gain.argmax())
            if gain[at] > best[0] + 1e-9:
                best = (float(gain[at]), Condition(feature, above, float(middle[at])))
    return best


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12,
                precision: float = 0.95, seed: int = 3) -> list[Rule]:
    """Ordered rules that pick out the bad texts.

    A rule stays only if at least ``precision`` of the pruning texts it covers are bad.
    """
    random = np.random.default_rng(seed)
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules and bad[left].any():
        grow = left & (random.random(len(bad)) < 2 / 3)
        prune = left & ~grow
        rule: Rule = []
        among = grow.copy()
        while bad[among].any() and not bad[among].all():
            gain, condition = _best_condition({k: v[among] for k, v in values.items()}, bad[among])
            if condition is None:
                break
            rule.append(condition)
            among &= condition.holds(values)

        def worth(candidate: Rule) -> float:
            covered = prune & _covers(candidate, values, len(bad))
            hits = int(bad[covered].sum())
            return (2 * hits - int(covered.sum())) / max(int(covered.sum()), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = prune & _covers(rule, values, len(bad))
        if not rule or not covered.any() or bad[covered].mean() < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, values, len(bad))
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
              text_column: str = "text", label_column: str = "quality",
              sample: int = TRAINING_TEXTS) -> list[Rule]:
    """Learn rules for label 0 from at most ``sample`` labelled texts, those of lowest id hash."""
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("__id"), F.col(label_column).alias("__label"))
              .orderBy(F.xxhash64("__id"), "__label").limit(sample))
    labelled = (docs.select(F.col(id_column).alias("__key"), F.col(text_column).alias("__text"))
                .join(F.broadcast(chosen), F.col("__key") == F.col("__id")))
    rows = (with_statistics(labelled, "__text").select("__id", "__label", *FEATURES).collect())
    rows = sorted(map(tuple, rows))
    if not rows:
        return []
    table = np.array([row[2:] for row in rows], float)
    return learn_rules({name: table[:, i] for i, name in enumerate(FEATURES)},
                       np.array([row[1] == 0 for row in rows]))


def verdict(rules: list[Rule]) -> Column:
    """False for a text that some rule covers, as one ordered conditional expression."""
    result = None
    for rule in rules:
        condition = rule[0].expression()
        for more in rule[1:]:
            condition &= more.expression()
        result = F.when(condition, False) if result is None else result.when(condition, False)
    return F.lit(True) if result is None else result.otherwise(True)


def judge(docs: DataFrame, rules: list[Rule], text_column: str = "text",
          least_words: int = 50) -> DataFrame:
    """``docs`` with statistics, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``least_words`` words, or with more than half of its
    words in repeated windows. Null and empty texts therefore fail.
    """
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    # A generated row keeps later filters on the verdict above the statistics; pushed below them,
    # they would repeat their expressions many times over.
    judged = with_statistics(docs, text_column).withColumn("__verdict", F.explode(F.array(F.struct(
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept")))))
    return judged.withColumns({"base_failed": F.col("__verdict.base_failed"),
                               "kept": F.col("__verdict.kept")}).drop("__verdict")
