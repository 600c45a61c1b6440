"""Quality rules learned as a decision list.

Two base rules reject texts that are too short or mostly repeat themselves.  Further rules are
learned by sequential covering: a rule grows one threshold condition at a time towards the rejected
examples, loses the conditions that do not help on examples set aside, and is kept if it is precise
there; the examples it covers are removed and the next rule is sought.  The list is applied as one
ordered Spark expression, so it can be read, edited and stored as text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molarwatch.llm.common import hashed_sample, stored, texts_of
from molarwatch.llm.text_stats import RATIOS, counted_rows, text_counts, with_ratios

BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Condition:
    column: str
    above: bool
    value: float

    def sql(self) -> str:
        return f"{self.column} {'>=' if self.above else '<'} {self.value!r}D"

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.column] >= self.value if self.above else table[self.column] < self.value


Rule = tuple[Condition, ...]


def covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, conditions: int) -> Rule:
    """Add the condition with the largest information gain until only rejected examples are left."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < conditions and (~bad[inside]).any():
        best, best_gain = None, 1e-9
        share = np.log2(bad[inside].mean())
        for column, values in table.items():
            mine = values[inside]
            for value in np.unique(np.quantile(mine[bad[inside]], np.linspace(0, 1, 33))):
                for above in (True, False):
                    hit = mine >= value if above else mine < value
                    wrong = int(bad[inside][hit].sum())
                    gain = wrong * (np.log2(wrong / hit.sum()) - share) if wrong else 0.0
                    if gain > best_gain:
                        best, best_gain = Condition(column, above, float(value)), gain
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(table)
    return tuple(rule)


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, max_rules: int = 12,
                conditions: int = 4, seed: int = 0) -> list[Rule]:
    """Rules that cover the examples marked ``bad``.  ``precision`` is what a rule must reach on the
    third of the examples set aside; without both kinds of examples there are no rules."""
    aside = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules:
        grow, prune = left & ~aside, left & aside
        if not bad[grow].any() or not bad[prune].any() or bad[grow].all():
            break
        rule = _grow({c: v[grow] for c, v in table.items()}, bad[grow], conditions)
        held = {c: v[prune] for c, v in table.items()}

        def worth(candidate: Rule) -> tuple[float, int]:
            hit = covered(candidate, held)
            right = int(bad[prune][hit].sum())
            return ((2 * right - hit.sum()) / max(hit.sum(), 1), right)

        options = [rule[:k] for k in range(1, len(rule) + 1)]
        if not options:
            break
        rule = max(options, key=worth)
        hit = covered(rule, held)
        if not hit.any() or bad[prune][hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered(rule, table)
    return rules


def rejected(rules: list[Rule]) -> Column:
    """The number of the first rule that a row meets, from 1; null if it meets none."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(F.expr(" and ".join(c.sql() for c in rule)), F.lit(k)).otherwise(out)
    return out


def labelled_sample(labels: DataFrame, size: int) -> DataFrame:
    """``doc_id, quality`` of about ``size`` labelled documents, so few that they can be broadcast."""
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    return stored(hashed_sample(marks.filter("doc_id is not null and quality is not null"), size))


def rules_from_labels(counts: DataFrame, marks: DataFrame) -> list[Rule]:
    """Rules learned from the rows of ``counts`` in ``marks`` that pass the base rules."""
    sample = (counts.filter(f"not ({BASE_FAILED})").join(F.broadcast(marks), "doc_id")
              .select(F.xxhash64("doc_id").alias("_at"), "quality", *RATIOS).toPandas().sort_values(["_at", *RATIOS]))
    return learn_rules({c: sample[c].to_numpy(float) for c in RATIOS}, sample["quality"].to_numpy() == 0)


def judged(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """``counts`` with ``base_failed``, the ``rule`` that rejects a row, if any, and ``kept``."""
    return (counts.withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("rule", F.when(~F.col("base_failed"), rejected(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def quality_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> DataFrame:
    """Counts, base verdict and learned verdict of every document of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored).  Rules are learned
    from about ``max_labelled`` labelled documents that pass the base rules, chosen by a hash of
    their id.  ``rule`` is the learned rule that rejects a document, null if none does.  A null or
    empty text has no words and fails the base rules; repeated rows are judged alike."""
    counts = stored(with_ratios(text_counts(docs)))
    return judged(counts, rules_from_labels(counts, labelled_sample(labels, max_labelled)))


def keep_good(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, with all their columns.

    Rules are learned first, from the labelled sample's texts alone.  No text is shuffled, and a row
    without an id, or with another row's id, is judged by its own text."""
    marks = labelled_sample(labels, max_labelled)
    texts = texts_of(docs).join(F.broadcast(marks.select("doc_id").distinct()), "doc_id", "left_semi")
    learned = rules_from_labels(with_ratios(text_counts(texts)), marks)
    return judged(with_ratios(counted_rows(docs)), learned).filter("kept").select("row.*")
