"""Statistical tests, annotation sampling and agreement, and accuracy intervals.

Spark aggregates compute every sufficient statistic; only the final tail probability is a
Python function, applied to the single result row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.functions.distributions import chi2_sf_udf, f_sf_udf
from molarwatch.functions.numeric import count_if, div, round_even
from molarwatch.functions.text import strip_unicode
from molarwatch.policy import DEFAULT_POLICY, Policy


def anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way analysis of variance of ``value`` across ``group`` (null groups dropped)."""
    per = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_m"), F.var_pop(value).alias("_v"))
    tot = per.agg(F.count(F.lit(1)).alias("groups"), F.sum("_n").cast("bigint").alias("n"),
                  (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_grand"))
    ss = per.crossJoin(F.broadcast(tot)).groupBy("groups", "n").agg(
        F.sum(F.col("_n") * (F.col("_m") - F.col("_grand")) ** 2).alias("_ssb"),
        F.sum(F.col("_n") * F.col("_v")).alias("_ssw"))
    d1 = (F.col("groups") - 1).cast("double")
    d2 = (F.col("n") - F.col("groups")).cast("double")
    fstat = F.try_divide(F.col("_ssb") / d1, F.col("_ssw") / d2)
    out = ss.select("groups", "n", fstat.alias("_f"), d1.alias("_d1"), d2.alias("_d2"))
    out = out.withColumn("_p", f_sf_udf("_f", "_d1", "_d2"))
    return out.select("groups", "n", round_even("_f", 4).alias("f_stat"), round_even("_p", 6).alias("p_value"),
                      F.coalesce(F.col("_p") < 0.05, F.lit(False)).alias("significant"))


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson chi-square test of independence of ``a`` and ``b`` (rows with a null dropped).

    Every cell of the full grid counts, zero cells included; at one degree of freedom each
    |observed - expected| is first reduced by 0.5 (not below 0).  Returns chi2, p_value, dof, n
    plus the number of rows and columns as ``_rows`` and ``_cols``.
    """
    base = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = base.groupBy(a, b).agg(F.count(F.lit(1)).alias("_o"))
    rows = cells.groupBy(a).agg(F.sum("_o").alias("_r"))
    cols = cells.groupBy(b).agg(F.sum("_o").alias("_c"))
    n = cells.agg(F.sum("_o").alias("_n"))
    shape = rows.agg(F.count(F.lit(1)).alias("_rows")).crossJoin(cols.agg(F.count(F.lit(1)).alias("_cols")))
    shape = shape.withColumn("dof", ((F.col("_rows") - 1) * (F.col("_cols") - 1)).cast("int"))
    grid = rows.crossJoin(cols).join(cells, [a, b], "left").crossJoin(F.broadcast(n)).crossJoin(F.broadcast(shape))
    o = F.coalesce(F.col("_o"), F.lit(0)).cast("double")
    e = F.col("_r").cast("double") * F.col("_c").cast("double") / F.col("_n").cast("double")
    dev = F.abs(o - e)
    dev = F.when(F.col("dof") == 1, F.greatest(dev - F.lit(0.5), F.lit(0.0))).otherwise(dev)
    stat = grid.groupBy("dof", "_n", "_rows", "_cols").agg(F.sum(dev * dev / e).alias("_chi2"))
    stat = stat.withColumn("_p", chi2_sf_udf("_chi2", F.col("dof").cast("double")))
    return stat.select(round_even("_chi2", 4).alias("chi2"), round_even("_p", 6).alias("p_value"), "dof",
                       F.col("_n").cast("bigint").alias("n"), "_rows", "_cols")


def rating_tier(rating: Column) -> Column:
    return F.when(rating <= 2, "1-2").when(rating == 3, "3").otherwise("4-5")


def label_rating_chi_square(reviews: DataFrame) -> DataFrame:
    """Chi-square test of review label against rating tier (<=2, 3, >=4)."""
    base = reviews.filter(F.col("label").isNotNull() & F.col("rating").isNotNull()) \
        .select("label", rating_tier(F.col("rating")).alias("_tier"))
    return chi_square(base, "label", "_tier").select("chi2", "p_value", "dof", "n")


def non_return_chi_square(patients: DataFrame, min_patients: int = 5) -> DataFrame:
    """Chi-square test of returning against primary treatment (treatments with enough patients);
    no row when fewer than two treatments qualify."""
    base = patients.filter(F.col("primary_treatment").isNotNull() & F.col("returned_patient").isNotNull())
    kept = base.groupBy("primary_treatment").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") >= min_patients)
    df = base.join(kept.select("primary_treatment"), "primary_treatment", "left_semi")
    res = chi_square(df, "primary_treatment", "returned_patient")
    return res.filter(F.col("_rows") >= 2).select(
        "chi2", "p_value", "dof", F.col("_rows").cast("bigint").alias("treatments"), "n")


def seeded_order(key: str, seed: int) -> list[Column]:
    """A reproducible pseudo-random order of rows, independent of partitioning and file layout."""
    return [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)]


def with_texts(few: DataFrame, reviews: DataFrame) -> DataFrame:
    """``few`` rows, chosen by a top-k or a limit, with their ``review_text``.

    They are computed now, so that their ids are constants that the scan of ``reviews`` filters on: no
    other text is read into a shuffle."""
    rows = few.collect()
    found = few.sparkSession.createDataFrame(rows, few.schema)
    texts = reviews.filter(F.col("review_id").isin([r.review_id for r in rows])).select("review_id", "review_text")
    return texts.join(F.broadcast(found), "review_id")


def relabel_sample(reviews: DataFrame, n: int = 30, seed: int = 42, texts: DataFrame | None = None) -> DataFrame:
    """Exactly min(n, rows) reviews, drawn without replacement in a seeded hash order, with a
    blank column for the second annotator.  ``texts`` (``reviews`` if not given) is read for those alone."""
    top = with_texts(reviews.select("review_id", "label").orderBy(*seeded_order("review_id", seed)).limit(n),
                     reviews if texts is None else texts)
    return top.select("review_id", "review_text", F.col("label").alias("original_label"),
                      F.lit("").alias("second_label"))


def label_agreement(pairs: DataFrame, a: str = "original_label", b: str = "second_label",
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count, percent agreement [1] and Cohen's kappa [3] over filled second labels.

    No row when no second label is filled, or when any filled one is not a known label.
    """
    second = strip_unicode(F.col(b))
    kept = pairs.filter(F.col(b).isNotNull() & (F.length(second) > 0)).select(
        F.col(a).alias("_a"), second.alias("_b"))
    tot = kept.agg(F.count(F.lit(1)).alias("pairs"),
                   count_if(F.col("_a") == F.col("_b")).alias("_agree"),
                   count_if(~F.col("_b").isin(*policy.labels)).alias("_invalid"))
    ma = kept.groupBy(F.col("_a").alias("_l")).agg(F.count(F.lit(1)).alias("_na"))
    mb = kept.groupBy(F.col("_b").alias("_l")).agg(F.count(F.lit(1)).alias("_nb"))
    pe_raw = ma.join(mb, "_l", "inner").agg(F.sum(F.col("_na") * F.col("_nb")).alias("_pe_num"))
    df = tot.crossJoin(pe_raw)
    po = div("_agree", "pairs")
    pe = F.coalesce(F.col("_pe_num"), F.lit(0)).cast("double") / (F.col("pairs").cast("double") ** 2)
    kappa = F.try_divide(po - pe, F.lit(1.0) - pe)
    return df.filter((F.col("pairs") > 0) & (F.col("_invalid") == 0)).select(
        "pairs", round_even(F.lit(100.0) * po, 1).alias("agreement_pct"), round_even(kappa, 3).alias("kappa"))


def wilson_interval(correct: Column, n: Column, z: float = 1.959964) -> tuple[Column, Column]:
    """Lower and upper end of the Wilson score interval of the share ``correct / n``."""
    n, z2 = n.cast("double"), z * z
    p = correct / n
    denom = F.lit(1.0) + F.lit(z2) / n
    centre = (p + F.lit(z2) / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n)) / denom
    return centre - half, centre + half


def accuracy_interval(predictions: DataFrame, by: str = "model", z: float = 1.959964) -> DataFrame:
    """Accuracy per model with its Wilson score interval."""
    per = predictions.groupBy(by).agg(F.count(F.lit(1)).alias("n"), count_if(F.col("correct")).alias("correct"))
    low, high = wilson_interval(F.col("correct"), F.col("n"), z)
    return per.select(by, "n", "correct", round_even(F.lit(100.0) * (F.col("correct") / F.col("n").cast("double")), 2).alias("accuracy_pct"),
                      round_even(F.lit(100.0) * low, 1).alias("ci_low"), round_even(F.lit(100.0) * high, 1).alias("ci_high"))


def model_monitoring(predictions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each model's accuracy per month against its own record.

    ``predictions`` carry the ``review_date``; rows without one drop out.  ``baseline`` is the accuracy over
    all earlier months together and ``label_shift`` half the sum of absolute differences between the month's
    and those months' shares of each stored label.  An ``alert`` is raised when even the upper end of the
    accuracy's Wilson interval is below the baseline.  The first month has neither and raises none.

    Rows are first reduced to counts per model and month, so the windows see one row for each."""
    topics = {f"_l{i}": F.col("label") == name for i, name in enumerate(policy.labels)}
    months = predictions.filter(F.col("review_date").isNotNull()).groupBy("model", F.date_format("review_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("correct")).alias("_right"), *[count_if(c).alias(name) for name, c in topics.items()])
    before = Window.partitionBy("model").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    seen = months.select("*", *[F.sum(c).over(before).alias(f"{c}_before") for c in ("n", "_right", *topics)])
    shift = sum((F.abs(F.col(c) / F.col("n") - F.col(f"{c}_before") / F.col("n_before")) for c in topics), F.lit(0.0)) / 2
    accuracy, baseline = F.col("_right") / F.col("n"), F.col("_right_before") / F.col("n_before")
    alert = (accuracy < baseline) & (wilson_interval(F.col("_right"), F.col("n"))[1] < baseline)
    return seen.select("model", "month", "n", accuracy.alias("accuracy"), baseline.alias("baseline"), shift.alias("label_shift"),
                       F.coalesce(alert, F.lit(False)).alias("alert"))
