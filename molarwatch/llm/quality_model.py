"""A quality classifier learned from trusted good texts and unlabelled text alone.

Bad examples are rarely labelled well, so the model minimises the non-negative unbiased risk of
positive-unlabelled learning: the unlabelled texts stand for good and bad ones together, the good
ones' part is subtracted by the estimated share of good text (the class prior), and what remains,
the risk on bad texts, is not allowed below zero.  The prior is estimated from the data as the
smallest ratio of unlabelled to good texts among those that look most alike to good ones.

The model is additive: each text ratio is cut at quantiles and every interval has its own weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molarwatch.llm.common import hashed_sample, stored
from molarwatch.llm.text_stats import RATIOS, text_counts, with_ratios


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    cuts: list[np.ndarray]
    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The estimated probability that a text with these ratios is good."""
        return _sigmoid(features(rows, self.cuts) @ self.weights)


def features(rows: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """One indicator per interval of each column, and a constant."""
    parts = [np.eye(len(c) + 1)[np.searchsorted(c, rows[:, k], "right")] for k, c in enumerate(cuts)]
    return np.hstack([*parts, np.ones((len(rows), 1))])


def _descend(gradient, size: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Minimise by Adam steps over the full sample."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled: however good texts are told from the rest, a
    region holds at least that share of them, with equality where there are no bad ones.  Regions are
    the texts scored highest by a classifier of good against unlabelled ones."""
    levels = np.quantile(good, np.linspace(0.0, 0.8, 41))
    slack = np.sqrt(np.log(40) / 2 / len(unlabelled)) + np.sqrt(np.log(40) / 2 / len(good))
    ratios = [((unlabelled >= x).mean() + slack * 0.5) / (good >= x).mean() for x in levels]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit_quality_model(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 400,
                      intervals: int = 12, penalty: float = 1e-4) -> QualityModel:
    """Fit on rows of text ratios.  ``prior`` is estimated unless given."""
    edges = np.linspace(0, 1, intervals + 1)[1:-1]
    tails = [0.005, 0.02, 0.98, 0.995]
    cuts = [np.unique(np.quantile(unlabelled[:, k], [*edges, *tails])) for k in range(unlabelled.shape[1])]
    p, u = features(good, cuts), features(unlabelled, cuts)

    def against_unlabelled(w):
        return p.T @ (_sigmoid(p @ w) - 1) / len(p) + u.T @ _sigmoid(u @ w) / len(u) + penalty * w

    if prior is None:
        w = _descend(against_unlabelled, p.shape[1], steps)
        prior = estimate_prior(p @ w, u @ w)

    def risk_gradient(w):
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        bad_risk = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        on_bad = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        if bad_risk < 0:  # the estimate has overfitted: step back towards zero
            return -on_bad + penalty * w
        return prior * (p.T @ (sp - 1)) / len(p) + on_bad + penalty * w

    return QualityModel(cuts, _descend(risk_gradient, p.shape[1], steps), prior)


def quality_scores(docs: DataFrame, labels: DataFrame, max_sample: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``quality``; only ``quality = 1`` is used.  A third of the documents,
    by a checksum of their id, is held out of all fitting.  About ``max_sample`` good and as many
    unlabelled documents are fitted on, chosen by a hash of their id.  A null or empty text is scored
    as a text without words.  Without good or unlabelled examples every score is 0.5."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    counts = stored(with_ratios(text_counts(docs)).withColumn("held_out", held_out).select("doc_id", "held_out", *RATIOS))
    good_ids = labels.filter("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    open_rows = counts.filter("not held_out")

    def sample(rows: DataFrame) -> np.ndarray:
        few = hashed_sample(rows, max_sample).select(F.xxhash64("doc_id").alias("_at"), *RATIOS).toPandas()
        return few.sort_values(["_at", *RATIOS])[list(RATIOS)].to_numpy(float)

    good, unlabelled = sample(open_rows.join(good_ids, "doc_id")), sample(open_rows)
    model = fit_quality_model(good, unlabelled) if len(good) and len(unlabelled) else None

    @F.pandas_udf("double")
    def scored(*columns: pd.Series) -> pd.Series:
        rows = np.column_stack([c.to_numpy(float) for c in columns])
        return pd.Series(model.score(rows) if model else np.full(len(rows), 0.5))

    return counts.withColumn("score", scored(*RATIOS)).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
