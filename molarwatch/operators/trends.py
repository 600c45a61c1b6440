"""Complaint and service-quality trends over months and quarters.

Series are aggregated to one row per (period, label) first; windows partition by label over
those rows, so a task holds one label's periods.  Lags and frames step over observed periods;
only the quarterly emerging report zero-fills, over quarters that have any complaint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.functions import labels as L
from molarwatch.functions.dates import month_key, quarter_key
from molarwatch.functions.numeric import count_if, div, pct, round_even, round_up
from molarwatch.policy import DEFAULT_POLICY, Policy


def _dated(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("review_date").isNotNull())


def complaint_growth(reviews: DataFrame) -> DataFrame:
    """Monthly complaints per label (not Positive, Neutral or null) with growth and share."""
    base = _dated(reviews).filter(F.col("label").isNotNull() & ~F.col("label").isin("Positive", "Neutral"))
    per = base.groupBy(month_key("review_date").alias("month"), "label").agg(
        F.count(F.lit(1)).alias("reviews"), round_up(F.avg("rating"), 2).alias("mean_rating"),
        count_if(F.col("rating") == 1).alias("one_star"))
    prev = F.lag("reviews").over(Window.partitionBy("label").orderBy("month"))
    month_total = F.sum("reviews").over(Window.partitionBy("month"))
    out = per.select("month", "label", "reviews", "mean_rating", "one_star",
                     round_up(div(F.lit(100.0) * (F.col("reviews") - prev), prev), 1).alias("growth_pct"),
                     round_up(pct(F.col("reviews"), month_total), 1).alias("share_pct"))
    g = F.col("growth_pct")
    return out.withColumn("trend", F.when(g.isNull(), "FIRST APPEARANCE").when(g >= 50, "RAPID GROWTH")
                          .when(g >= 20, "INCREASING").when(g <= -20, "DECLINING").otherwise("STABLE"))


def emerging_monthly(reviews: DataFrame) -> DataFrame:
    """Label-months whose volume jumps against the label's two previous observed months."""
    base = _dated(reviews).filter(F.col("label").isNotNull() & (F.col("label") != "Positive"))
    per = base.groupBy(month_key("review_date").alias("month"), "label").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
        count_if(F.col("rating") == 1).alias("one_star"))
    w = Window.partitionBy("label").orderBy("month")
    baseline = round_up(F.avg("reviews").over(w.rowsBetween(-2, -1)), 2)
    prev_mean = F.lag("mean_rating").over(w)
    quart = F.ntile(4).over(Window.partitionBy("month").orderBy(F.col("reviews").desc(), F.col("label").asc()))
    df = per.select("month", "label", "reviews", "mean_rating", "one_star", baseline.alias("baseline"),
                    round_up(F.col("mean_rating") - prev_mean, 2).alias("rating_change"),
                    quart.cast("int").alias("quartile"))
    b, n = F.col("baseline"), F.col("reviews")
    df = df.withColumn("ratio", round_up(div(n, F.when(b != 0, b)), 2))
    status = F.when(b.isNull(), "NEW CATEGORY").when(F.col("ratio") >= 2, "EMERGING CRISIS") \
        .when(F.col("ratio") >= 1.5, "ELEVATED RISK")
    return df.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "month", "label", "reviews", "mean_rating", "one_star", "baseline", "ratio", "rating_change",
        "quartile", "status")


def quarterly_volume(reviews: DataFrame, by_label: bool = True) -> DataFrame:
    """Review count and mean rating [2, half even] per quarter (and label)."""
    keys = [quarter_key("review_date").alias("quarter")] + (["label"] if by_label else [])
    return _dated(reviews).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reviews"), round_even(F.avg("rating"), 2).alias("mean_rating"))


def period_volume(reviews: DataFrame, grain: str = "month", by_label: bool = False,
                  labels: list[str] | None = None, since=None) -> DataFrame:
    """Review count and mean rating [2, half even] per day, month or quarter, optionally per label."""
    df = _dated(reviews)
    if labels is not None:
        df = df.filter(F.col("label").isin(*labels))
    if since is not None:
        df = df.filter(F.col("review_date") >= F.lit(since))
    period = {"day": F.col("review_date").cast("string"), "month": month_key("review_date"),
              "quarter": quarter_key("review_date")}[grain]
    keys = [period.alias("period")] + (["label"] if by_label else [])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("reviews"), round_even(F.avg("rating"), 2).alias("mean_rating"))


def emerging_quarterly(reviews: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quarterly complaint trend per label, zero-filled over quarters with any complaint."""
    base = _dated(reviews).filter(L.is_complaint("label", policy)) \
        .withColumn("quarter", quarter_key("review_date"))
    counts = base.groupBy("label", "quarter").agg(F.count(F.lit(1)).alias("n"))
    quarters = counts.select("quarter").distinct()
    labels = counts.select("label").distinct()
    grid = labels.crossJoin(quarters).join(counts, ["label", "quarter"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy("label").orderBy(F.col("quarter").desc())
    ranked = grid.withColumn("rn", F.row_number().over(w))
    rn, n = F.col("rn"), F.col("n")
    per = ranked.groupBy("label").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("_q"),
        F.avg(F.when(rn <= 2, n)).alias("_recent"),
        F.avg(F.when((rn >= 3) & (rn <= 4), n)).alias("_prior"),
        F.max(F.when(rn == 1, n)).alias("_last"),
        F.max(F.when(rn == 2, n)).alias("_prev"),
    )
    trend_raw = F.when((F.col("_q") < 3) | (F.col("_prior") == 0), F.lit(0.0)) \
        .otherwise(F.lit(100.0) * (F.col("_recent") - F.col("_prior")) / F.col("_prior"))
    last, prev = F.col("_last"), F.col("_prev")
    growth_raw = F.when(prev.isNull(), F.lit(None).cast("double")) \
        .when((prev == 0) & (last == 0), F.lit(0.0)) \
        .when(prev == 0, F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * (last - prev) / prev)
    out = per.select(
        "label", "total", round_even("_recent", 1).alias("recent_mean"), round_even("_prior", 1).alias("prior_mean"),
        round_even(trend_raw, 1).alias("trend_pct"), round_even(growth_raw, 1).alias("latest_growth"),
        (F.coalesce(round_even(growth_raw, 1) > 50, F.lit(False)) | ((prev == 0) & (last > 0))).alias("emerging"),
    )
    t = F.col("trend_pct")
    out = out.withColumn("trend", F.when(t > 20, "Rising").when(t < -20, "Declining").otherwise("Stable"))
    return out.select("label", "total", "recent_mean", "prior_mean", "trend_pct", "trend", "latest_growth",
                      F.coalesce("emerging", F.lit(False)).alias("emerging"))


def volume_trend(reviews: DataFrame) -> DataFrame:
    """Per label: mean count of the last two observed quarters against all earlier quarters."""
    base = _dated(reviews).filter(F.col("label").isNotNull())
    counts = base.groupBy("label", quarter_key("review_date").alias("quarter")).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rn", F.row_number().over(Window.partitionBy("label").orderBy(F.col("quarter").desc())))
    per = ranked.groupBy("label").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.avg(F.when(F.col("rn") <= 2, F.col("n"))).alias("_recent"),
        F.avg(F.when(F.col("rn") > 2, F.col("n"))).alias("_earlier"),
    )
    change = F.when(F.col("quarters") >= 3,
                    round_even(pct(F.col("_recent") - F.col("_earlier"), F.col("_earlier")), 1))
    out = per.select("label", "quarters", change.alias("change_pct"))
    c = F.col("change_pct")
    return out.withColumn("trend", F.when(c.isNull(), "Insufficient Data").when(c >= 30, "RISING")
                          .when(c >= 10, "INCREASING").when(c <= -30, "DECLINING").when(c <= -10, "DECREASING")
                          .otherwise("STABLE"))


def rating_slope(reviews: DataFrame) -> DataFrame:
    """Per label: least-squares slope of the quarterly mean rating over the quarter index."""
    base = _dated(reviews).filter(F.col("label").isNotNull() & F.col("rating").isNotNull())
    q = base.groupBy("label", quarter_key("review_date").alias("quarter")).agg(
        round_even(F.avg("rating"), 2).alias("_m"))
    idx = F.row_number().over(Window.partitionBy("label").orderBy("quarter")) - 1
    q = q.withColumn("_i", idx.cast("double"))
    per = q.groupBy("label").agg(F.count(F.lit(1)).alias("quarters"), F.regr_slope("_m", "_i").alias("_slope"))
    slope = F.when(F.col("quarters") >= 3, round_even("_slope", 4))
    out = per.select("label", "quarters", slope.alias("slope"))
    s = F.col("slope")
    return out.withColumn("direction", F.when(s.isNull(), "Insufficient Data").when(s > 0.01, "Improving")
                          .when(s < -0.01, "Worsening").otherwise("Stable"))


def service_quality(reviews: DataFrame) -> DataFrame:
    """Service quality score per label, joined to its volume trend and rating slope."""
    base = reviews.filter(F.col("label").isNotNull() & F.col("rating").isNotNull())
    r = F.col("rating")
    per = base.groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"), round_even(F.avg(r), 2).alias("mean_rating"),
        round_even(F.stddev_samp(r), 2).alias("sd"), F.min(r).alias("min_rating"), F.max(r).alias("max_rating"),
        count_if(r == 1).alias("one_star"), count_if(r == 5).alias("five_star"))
    total = F.sum("reviews").over(Window.partitionBy())
    per = per.withColumn("one_star_pct", round_even(pct("one_star", "reviews"), 1)) \
        .withColumn("share_pct", round_even(pct(F.col("reviews"), total), 1))
    score = round_even((F.lit(5.0) - F.col("mean_rating")) * F.log1p(F.col("reviews").cast("double"))
                       * (F.lit(1.0) + F.col("one_star_pct") / F.lit(100.0)), 2)
    per = per.withColumn("score", score)
    vt = volume_trend(reviews).select("label", F.col("trend").alias("volume_trend"))
    rs = rating_slope(reviews).select("label", "direction")
    return per.join(vt, "label", "left").join(rs, "label", "left").select(
        "label", "reviews", "mean_rating", "sd", "min_rating", "max_rating", "one_star", "five_star",
        "one_star_pct", "share_pct", "score", "volume_trend", "direction")


def first_last_trend(reviews: DataFrame, months: int = 3, min_months: int = 6) -> DataFrame:
    """Per label with enough active months: do its last months average more reviews than its first?"""
    base = _dated(reviews).filter(F.col("label").isNotNull())
    counts = base.groupBy("label", month_key("review_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    asc = F.row_number().over(Window.partitionBy("label").orderBy("month"))
    desc = F.row_number().over(Window.partitionBy("label").orderBy(F.col("month").desc()))
    ranked = counts.withColumn("_a", asc).withColumn("_d", desc)
    per = ranked.groupBy("label").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.when(F.col("_a") <= months, F.col("n"))).alias("first_mean"),
        F.avg(F.when(F.col("_d") <= months, F.col("n"))).alias("last_mean"),
    ).filter(F.col("months") >= min_months)
    return per.withColumn("trend", F.when(F.col("last_mean") > F.col("first_mean"), "rising")
                          .otherwise("stable or declining"))
