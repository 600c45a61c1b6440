"""One final label per review from several annotators who disagree.

Each annotator's vote counts by how reliable it proved to be, which is estimated together with the final
labels by expectation maximisation (Dawid and Skene's method), without any known right answers.

Reviews with the same votes get the same result, so the rounds run over the distinct combinations of votes
with their counts.  A round is one aggregation; only its sums, a number per annotator, vote and label, reach
the driver, and the next round takes them as constants.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molarwatch.functions.text import strip_unicode
from molarwatch.policy import DEFAULT_POLICY, Policy
from molarwatch.session import work_dir


def votes_per_review(reviews: DataFrame, relabels: DataFrame, normalized: DataFrame, labels: list[str]) -> DataFrame:
    """``review_id, votes`` of the stored reviews with at least two votes.

    Annotators are the stored label, the second label and each prompt template.  A vote is the number
    ``annotator x number of labels + label``; anything but an exact label is none."""
    templates = sorted(r.template for r in normalized.select("template").distinct().collect())  # a few prompts

    def code(annotator: Column, vote: Column) -> Column:
        place = F.array_position(F.lit(labels), vote)
        return F.when(place > 0, annotator * len(labels) + place - 1).cast("int")

    second = relabels.select("review_id", code(F.lit(1), strip_unicode("second_label")).alias("vote"))
    prompted = normalized.filter(~F.col("invalid")).select(
        "review_id", code(F.array_position(F.lit(templates), F.col("template")) + 1, F.col("prediction")).alias("vote")) if templates else None
    others = (second if prompted is None else second.unionByName(prompted)).groupBy("review_id").agg(F.collect_set("vote").alias("_others"))
    stored = reviews.select("review_id", F.array(code(F.lit(0), F.col("label"))).alias("_own"))
    votes = F.array_sort(F.array_compact(F.concat("_own", "_others")))
    return stored.join(others, "review_id").select("review_id", votes.alias("votes")).filter(F.size("votes") >= 2)


def _vote_shares(k: int) -> Column:
    """For each label, the share of a review's votes that name it."""
    named = lambda t: F.size(F.filter("votes", lambda v: v % k == t))
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda t: named(t) / F.size("votes"))


def _likelihoods(prior: np.ndarray, chance: np.ndarray) -> Column:
    """For each label, its prior times the chance of every vote under it; ``chance`` is by vote and label."""
    k = len(prior)
    start, table = F.lit(prior.tolist()), F.lit(chance.ravel().tolist())
    return F.transform(F.sequence(F.lit(1), F.lit(k)), lambda t: F.aggregate(
        "votes", F.element_at(start, t), lambda product, v: product * F.element_at(table, v * k + t)))


def _scaled(df: DataFrame) -> DataFrame:
    """``p`` scaled to sum to 1."""
    return df.withColumn("_sum", F.aggregate("p", F.lit(0.0), lambda a, x: a + x)).withColumn(
        "p", F.transform("p", lambda x: x / F.col("_sum"))).drop("_sum")


def adjudicated_labels(reviews: DataFrame, relabels: DataFrame, normalized: DataFrame, rounds: int = 20,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``review_id, votes, agreed, label, probability`` of every review with at least two votes.

    ``votes`` counts them and ``agreed`` tells whether all name one label.  Each of the ``rounds``
    re-estimates how common each label is and how often each annotator gives each vote for it (with one
    added to every count), then each review's label.  Labels within 1e-9 of the likeliest tie, and the
    alphabetically first wins.  ``normalized`` are the replies of ``normalize_responses``."""
    labels = sorted(policy.labels)
    k = len(labels)
    work_dir(reviews.sparkSession)
    judged = votes_per_review(reviews, relabels, normalized, labels).checkpoint()
    patterns = judged.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    p, prior, chance = _vote_shares(k), np.full(k, 1 / k), np.ones((0, k))
    for _ in range(rounds):
        # Every review counts once under -1, for the priors, and once under each of its votes.
        weighed = _scaled(patterns.withColumn("p", p)).select("n", "p", F.explode(F.concat(F.array(F.lit(-1)), "votes")).alias("vote"))
        sums = {r[0]: np.array(r[1:]) for r in weighed.groupBy("vote").agg(
            *[F.sum(F.col("n") * F.col("p")[t]).alias(f"_{t}") for t in range(k)]).collect()}
        if not sums:
            break
        prior = sums[-1] / sums[-1].sum()
        given = np.array([sums.get(v, np.zeros(k)) for v in range((max(sums) // k + 1) * k)]).reshape(-1, k, k)
        chance = (1 + given) / (k + given.sum(axis=1, keepdims=True))
        p = _likelihoods(prior, chance)

    best = F.array_position(F.transform("p", lambda x: x >= F.array_max("p") - 1e-9), F.lit(True)).cast("int")
    return _scaled(judged.withColumn("p", p)).withColumn("_best", best).select(
        "review_id", F.size("votes").alias("votes"),
        (F.size(F.array_distinct(F.transform("votes", lambda v: v % k))) == 1).alias("agreed"),
        F.element_at(F.lit(labels), F.col("_best")).alias("label"), F.element_at("p", F.col("_best")).alias("probability"))
