"""Patient retention and visit analytics: volumes, completion, return and dropout, engagement,
trends, risk tiers, outliers and slices.

Per-treatment reports aggregate first; windows then run over the per-treatment (or
per-treatment-month) rows, which number in the tens or thousands however large the tables grow.
Whole-table statistics (means, deviations, exact percentiles of small-domain values) are one-row
aggregates crossed back with a broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.functions import labels as L
from molarwatch.functions.dates import month_key
from molarwatch.functions.numeric import count_if, div, pct, round_even, round_up
from molarwatch.policy import DEFAULT_POLICY, Policy


def _lit_date(d) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def _one(df: DataFrame) -> DataFrame:
    return F.broadcast(df)


def care_span(df_first="first_visit_date", df_last="last_visit_date") -> Column:
    return F.datediff(F.col(df_last), F.col(df_first))


# ---------------------------------------------------------------- visits by treatment

def treatment_volume(visits: DataFrame) -> DataFrame:
    """Per treatment: visits, distinct patients, mean visit number, share, rank, running total."""
    per = visits.groupBy("treatment_type").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("patient_id").alias("patients"),
        round_up(F.avg("visit_number"), 2).alias("mean_visit_number"),
    )
    total = F.sum("visits").over(Window.partitionBy())
    order = Window.orderBy(F.col("visits").desc(), F.col("treatment_type").asc_nulls_last())
    share = round_up(pct(F.col("visits"), total), 2)
    out = per.select(
        "treatment_type", "visits", "patients", "mean_visit_number", share.alias("share_pct"),
        F.rank().over(Window.orderBy(F.col("visits").desc())).cast("int").alias("volume_rank"),
        F.sum("visits").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_visits"),
    )
    s = F.col("share_pct")
    return out.withColumn("category", F.when(s >= 10, "Core").when(s >= 5, "Standard").otherwise("Specialist"))


def completion_rates(visits: DataFrame) -> DataFrame:
    """Per treatment: completed and other visits, rate and gap, position and quartile."""
    per = visits.groupBy("treatment_type").agg(
        F.count(F.lit(1)).alias("visits"),
        count_if(F.col("treatment_status") == "Completed").alias("completed"),
    ).withColumn("other", F.col("visits") - F.col("completed"))
    rate = pct("completed", "visits")
    order = Window.orderBy(rate.desc(), F.col("treatment_type").asc_nulls_last())
    quart = F.ntile(4).over(order)
    names = F.when(quart == 1, "Top Performer").when(quart == 2, "Above Average") \
        .when(quart == 3, "Below Average").otherwise("Needs Intervention")
    return per.select(
        "treatment_type", "visits", "completed", "other",
        round_up(rate, 2).alias("rate"), round_up(F.lit(100.0) - rate, 2).alias("gap"),
        F.row_number().over(order).cast("int").alias("position"),
        quart.cast("int").alias("quartile_no"), names.alias("quartile"),
    )


def visits_by_month(visits: DataFrame) -> DataFrame:
    """Visits per (month, treatment)."""
    return visits.groupBy(month_key("visit_date").alias("month"), "treatment_type").agg(
        F.count(F.lit(1)).alias("visits"))


def visits_by_year(visits: DataFrame, last_year: int | None = None) -> DataFrame:
    """Visits per calendar year, optionally up to ``last_year``."""
    per = visits.groupBy(F.year("visit_date").alias("year")).agg(F.count(F.lit(1)).alias("visits"))
    return per if last_year is None else per.filter(F.col("year") <= last_year)


def mean_visits_by_treatment(patients: DataFrame) -> DataFrame:
    """Patients and mean visits, unrounded and [2], per primary treatment, null included."""
    return patients.groupBy("primary_treatment").agg(
        F.count(F.lit(1)).alias("patients"), F.avg("total_visits").alias("mean_visits")
    ).withColumn("mean_visits_rounded", round_up("mean_visits", 2))


def treatment_trends(visits: DataFrame) -> DataFrame:
    """Monthly visits per treatment with growth, moving average, running total, peak and trend.

    Steps go over observed months only.  The window is partitioned by treatment over monthly
    aggregates, so each task holds one treatment's months.
    """
    per = visits.groupBy("treatment_type", month_key("visit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("treatment_type").orderBy("month")
    prev = F.lag("visits", 1).over(w)
    back3 = F.lag("visits", 3).over(w)
    g1 = round_up(div(F.lit(100.0) * (F.col("visits") - prev), prev), 1)
    g3 = round_up(div(F.lit(100.0) * (F.col("visits") - back3), back3), 1)
    out = per.select(
        "treatment_type", "month", "visits", prev.cast("bigint").alias("prev_visits"),
        g1.alias("growth_1"), g3.alias("growth_3"),
        round_up(F.avg("visits").over(w.rowsBetween(-2, 0)), 1).alias("moving_avg"),
        F.sum("visits").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_visits"),
        (F.col("visits") == F.max("visits").over(Window.partitionBy("treatment_type"))).alias("peak"),
    )
    g = F.col("growth_1")
    return out.withColumn(
        "trend",
        F.when(g.isNull(), "INSUFFICIENT_DATA").when(g >= 20, "SURGE").when(g >= 5, "GROWING")
        .when(g >= -5, "STABLE").otherwise("DECLINING"),
    )


# ---------------------------------------------------------------- patients

def return_rates(patients: DataFrame) -> DataFrame:
    """OVERALL rows per returned flag and BY_TREATMENT rows (>=5 patients) with a churn rank."""
    overall = patients.groupBy(F.col("returned_patient").alias("segment")).agg(
        F.count(F.lit(1)).alias("patients"),
        round_up(F.avg("total_visits"), 2).alias("mean_visits"),
        round_up(F.avg(care_span()), 0).alias("mean_span_days"),
    )
    overall = overall.select(
        F.lit("OVERALL").alias("breakdown"), "segment", "patients",
        round_up(pct(F.col("patients"), F.sum("patients").over(Window.partitionBy())), 2).alias("share_pct"),
        "mean_visits", "mean_span_days",
    )
    by_t = patients.groupBy(F.col("primary_treatment").alias("segment")).agg(
        F.count(F.lit(1)).alias("patients"),
        count_if(F.col("returned_patient") == "Yes").alias("_yes"),
        count_if(F.col("returned_patient") == "No").alias("_no"),
    ).filter(F.col("patients") >= 5)
    churn = pct("_no", "patients")
    by_t = by_t.select(
        F.lit("BY_TREATMENT").alias("breakdown"), "segment", "patients",
        round_up(pct("_yes", "patients"), 2).alias("returned_pct"),
        round_up(churn, 1).alias("churn_pct"),
        F.rank().over(Window.orderBy(churn.desc())).cast("int").alias("churn_rank"),
    )
    cols = ["breakdown", "segment", "patients", "share_pct", "mean_visits", "mean_span_days",
            "returned_pct", "churn_pct", "churn_rank"]
    return overall.unionByName(by_t, allowMissingColumns=True).select(*cols)


def dropout_rates(patients: DataFrame) -> DataFrame:
    """Per primary treatment: patients, never returned, returned and dropout rate."""
    per = patients.groupBy("primary_treatment").agg(
        F.count(F.lit(1)).alias("patients"),
        count_if(F.col("returned_patient") == "No").alias("never_returned"),
        count_if(F.col("returned_patient") == "Yes").alias("returned"),
    )
    return per.withColumn("dropout_pct", round_up(pct("never_returned", "patients"), 2))


def visit_engagement(patients: DataFrame) -> DataFrame:
    """Visit statistics and engagement level per primary treatment with at least 3 patients."""
    v = F.col("total_visits")
    per = patients.groupBy("primary_treatment").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg(v).alias("_mean"),
        F.avg(v.cast("double") * v.cast("double")).alias("_mean_sq"),
        F.min(v).alias("min_visits"), F.max(v).alias("max_visits"),
        count_if(v >= 5).alias("_high"), count_if(v == 1).alias("_single"),
    ).filter(F.col("patients") >= 3)
    mean2 = round_up("_mean", 2)
    var2 = round_up(F.col("_mean_sq") - F.col("_mean") * F.col("_mean"), 2)
    out = per.select(
        "primary_treatment", "patients", mean2.alias("mean_visits"), "min_visits", "max_visits",
        (F.col("max_visits") - F.col("min_visits")).cast("int").alias("visit_range"),
        round_up(F.sqrt(var2), 2).alias("sd_visits"),
        round_up(pct("_high", "patients"), 1).alias("high_pct"),
        round_up(pct("_single", "patients"), 1).alias("single_pct"),
    )
    all_w = Window.partitionBy()
    out = out.withColumn("mean_rank", F.rank().over(Window.orderBy(F.col("mean_visits").desc())).cast("int"))
    out = out.withColumn("deviation", round_up(F.col("mean_visits") - F.avg("mean_visits").over(all_w), 2))
    h = F.col("high_pct")
    return out.withColumn("level", F.when(h >= 30, "HIGH").when(h >= 15, "MEDIUM").otherwise("LOW"))


def high_risk_patients(patients: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Patients who never returned, tiered CRITICAL, HIGH or MEDIUM."""
    one = F.col("total_visits") == 1
    tier = F.when(one & L.is_high_complexity("primary_treatment", policy), "CRITICAL") \
        .when(one, "HIGH").otherwise("MEDIUM")
    return patients.filter(F.col("returned_patient") == "No").select(
        "patient_id", "age", "gender", "primary_treatment", "total_visits", "last_visit_date",
        tier.alias("risk_tier"))


def behavior_segments(patients: DataFrame) -> DataFrame:
    """Patients by engagement x recency: size, share, averages, churn and a segment tag."""
    latest = patients.agg(F.max("last_visit_date").alias("_latest"))
    df = patients.crossJoin(_one(latest))
    v = F.col("total_visits")
    recency = F.datediff(F.col("_latest"), F.col("last_visit_date"))
    eng = F.when(v >= 8, "Power User").when(v >= 4, "Engaged").when(v >= 2, "Returning").otherwise("One-Time")
    rec = F.when(recency <= 90, "Active").when(recency <= 365, "Lapsing").otherwise("Churned")
    per = df.groupBy(eng.alias("engagement"), rec.alias("recency")).agg(
        F.count(F.lit(1)).alias("patients"),
        round_up(F.avg(v), 2).alias("mean_visits"),
        round_up(F.avg(recency), 0).alias("mean_recency"),
        round_up(F.avg(care_span()), 0).alias("mean_tenure"),
        count_if(F.col("returned_patient") == "No").alias("_no"),
    )
    e, r = F.col("engagement"), F.col("recency")
    tag = (
        F.when((e == "One-Time") & (r == "Churned"), "LOST")
        .when((e == "One-Time") & (r == "Lapsing"), "AT RISK")
        .when((e == "Returning") & (r == "Lapsing"), "NEEDS ATTENTION")
        .when((e == "Power User") & (r == "Active"), "CHAMPION")
        .when((e == "Engaged") & (r == "Active"), "LOYAL")
        .otherwise("MONITOR")
    )
    return per.select(
        "engagement", "recency", "patients",
        round_up(pct(F.col("patients"), F.sum("patients").over(Window.partitionBy())), 1).alias("share_pct"),
        "mean_visits", "mean_recency", "mean_tenure",
        round_up(pct("_no", "patients"), 1).alias("churn_pct"), tag.alias("tag"),
    )


def treatment_review_figures(reviews: DataFrame, rated_only: bool) -> DataFrame:
    """One row over reviews labelled exactly Treatment: count, one-star, mean, low (<=2) count."""
    df = reviews.filter(F.col("label") == "Treatment")
    if rated_only:
        df = df.filter(F.col("rating").isNotNull())
    return df.agg(
        F.count(F.lit(1)).alias("complaint_reviews"),
        count_if(F.col("rating") == 1).alias("one_star"),
        F.avg("rating").alias("_mean"),
        count_if(F.col("rating") <= 2).alias("low_count"),
    )


def dropout_vs_complaints(patients: DataFrame, reviews: DataFrame) -> DataFrame:
    """Dropout rate per treatment beside the overall Treatment-review figures, with a status."""
    per = patients.groupBy("primary_treatment").agg(
        F.count(F.lit(1)).alias("patients"),
        count_if(F.col("returned_patient") == "No").alias("dropouts"),
        count_if((F.col("returned_patient") == "No") & (F.col("total_visits") == 1)).alias("single_visit_dropouts"),
    )
    raw = pct("dropouts", "patients")
    order = Window.orderBy(raw.desc(), F.col("primary_treatment").asc_nulls_last())
    per = per.select(
        "primary_treatment", "patients", "dropouts", "single_visit_dropouts",
        round_up(raw, 1).alias("dropout_pct"),
        F.row_number().over(order).cast("int").alias("position"),
        F.lag(round_up(raw, 1)).over(order).alias("prev_pct"),
    )
    rev = treatment_review_figures(reviews, rated_only=False).select(
        "complaint_reviews", "one_star", round_up("_mean", 2).alias("mean_rating"),
        round_up(pct("low_count", "complaint_reviews"), 1).alias("low_pct"))
    df = per.crossJoin(_one(rev))
    d, m = F.col("dropout_pct"), F.col("mean_rating")
    status = F.when((d > 30) & (m < 2), "CRITICAL").when(d > 20, "HIGH").when(d > 10, "MODERATE").otherwise("STABLE")
    return df.withColumn("status", status)


def completion_vs_sentiment(visits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Completion rate per treatment beside overall Treatment-review sentiment, with a status."""
    per = visits.groupBy("treatment_type").agg(
        F.count(F.lit(1)).alias("visits"),
        count_if(F.col("treatment_status") == "Completed").alias("_done"),
        count_if(F.col("treatment_status") == "Incomplete").alias("incomplete"),
    )
    raw = pct("_done", "visits")
    order = Window.orderBy(raw.asc(), F.col("treatment_type").asc_nulls_last())
    per = per.select(
        "treatment_type", "visits", round_up(raw, 2).alias("completion_pct"), "incomplete",
        F.row_number().over(order).cast("int").alias("position"),
    )
    fig = treatment_review_figures(reviews, rated_only=True)
    has = F.col("complaint_reviews") > 0
    mean = F.col("_mean")
    rev = fig.select(
        F.when(has, F.col("complaint_reviews")).alias("complaint_reviews"),
        F.when(has, round_up(mean, 2)).alias("mean_rating"),
        F.when(has, F.col("low_count")).alias("low_count"),
        F.when(has, round_up(pct("low_count", "complaint_reviews"), 1)).alias("low_pct"),
        F.when(has, F.when(mean < 2, "Critical").when(mean < 3, "Poor").when(mean < 4, "Mixed")
               .otherwise("Positive")).alias("sentiment"),
    )
    df = per.crossJoin(_one(rev))
    c, m = F.col("completion_pct"), F.col("mean_rating")
    status = (F.when((c < 70) & (m < 2.5), "CRITICAL").when((c < 80) & (m < 3), "HIGH")
              .when(c < 85, "MONITOR").otherwise("STABLE"))
    return df.withColumn("status", status)


def _risk_flags(patients: DataFrame, policy: Policy) -> DataFrame:
    never = (F.col("returned_patient") == "No")
    flags = [
        F.coalesce(never, F.lit(False)).cast("int"),
        F.coalesce(F.col("total_visits") == 1, F.lit(False)).cast("int"),
        L.is_high_complexity("primary_treatment", policy).cast("int"),
    ]
    heavy = F.coalesce(F.col("total_visits") > 11, F.lit(False)).cast("int")
    three = flags[0] + flags[1] + flags[2]
    return patients.withColumn("_three", three).withColumn("score", (three + heavy).cast("int"))


def patient_risk_profile(patients: DataFrame, visits: DataFrame, as_of, k: int = 50,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The k highest-risk patients with visit history figures and rank within their treatment.

    Only the k selected rows are ranked: a patient's rank in its treatment is one plus the number
    of patients of that treatment that sort before it, counted with a broadcast of the k rows.
    """
    flagged = _risk_flags(patients, policy)
    t = F.col("_three")
    tier = F.when(t == 3, "Critical").when(t == 2, "High").when(t == 1, "Medium").otherwise("Low")
    tier_order = F.when(t == 3, 1).when(t == 2, 2).when(t == 1, 3).otherwise(4)
    cand = flagged.withColumn("tier", tier).withColumn("_tier_order", tier_order).filter(F.col("tier") != "Low")
    top = cand.orderBy("_tier_order", F.col("score").desc(), F.col("total_visits").desc(), "patient_id").limit(k)
    top = top.select("patient_id", "primary_treatment", "age", "total_visits", "score", "tier",
                     "_three", "_tier_order", "last_visit_date")
    o = flagged.select(F.col("primary_treatment").alias("o_t"), F.col("_three").alias("o_s"),
                       F.col("age").alias("o_age"), F.col("patient_id").alias("o_id"))
    c = top.select(F.col("patient_id").alias("c_id"), F.col("primary_treatment").alias("c_t"),
                   F.col("_three").alias("c_s"), F.col("age").alias("c_age"))
    age_before = (F.col("o_age").isNotNull() & F.col("c_age").isNull()) | \
        F.coalesce(F.col("o_age") > F.col("c_age"), F.lit(False))
    before = (F.col("o_s") > F.col("c_s")) | (
        (F.col("o_s") == F.col("c_s"))
        & (age_before | (F.col("o_age").eqNullSafe(F.col("c_age")) & (F.col("o_id") < F.col("c_id")))))
    ahead = o.join(F.broadcast(c), F.col("o_t").eqNullSafe(F.col("c_t")) & before, "inner") \
        .groupBy("c_id").agg(F.count(F.lit(1)).alias("_ahead"))
    tmean = patients.groupBy("primary_treatment").agg(F.avg("total_visits").alias("_tmean"))
    vis = visits.join(F.broadcast(top.select("patient_id")), "patient_id", "left_semi").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_visits"),
        count_if(F.col("treatment_status") == "Incomplete").alias("_incomplete"))
    df = (top.join(F.broadcast(ahead), top["patient_id"] == ahead["c_id"], "left")
          .join(F.broadcast(vis), "patient_id", "left")
          .join(F.broadcast(tmean), top["primary_treatment"].eqNullSafe(tmean["primary_treatment"]), "left"))
    out = df.select(
        "patient_id", top["primary_treatment"], "age", "total_visits", "score", "tier",
        F.coalesce("_incomplete", F.lit(0)).cast("bigint").alias("incomplete"),
        round_up(pct("_incomplete", "_visits"), 1).alias("incomplete_pct"),
        F.datediff(_lit_date(as_of), F.col("last_visit_date")).cast("int").alias("days_since_last"),
        round_up("_tmean", 1).alias("treatment_mean"),
        (F.coalesce("_ahead", F.lit(0)) + 1).cast("int").alias("treatment_rank"),
        "_tier_order",
    )
    return out.orderBy("_tier_order", F.col("score").desc(), F.col("total_visits").desc(), "patient_id").drop("_tier_order")


def followup_risk_queue(patients: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Patients with at least two of: high complexity, one visit, never returned."""
    score = (L.is_high_complexity("primary_treatment", policy).cast("int")
             + F.coalesce(F.col("total_visits") == 1, F.lit(False)).cast("int")
             + F.coalesce(F.col("returned_patient") == "No", F.lit(False)).cast("int"))
    df = patients.withColumn("score", score.cast("int")).filter(F.col("score") >= 2)
    s = F.col("score")
    return df.select(
        "patient_id", "primary_treatment", "age", "total_visits", "returned_patient", "score",
        F.when(s == 3, "Critical").when(s == 2, "High").when(s == 1, "Medium").otherwise("Low").alias("level"),
        care_span().cast("int").alias("care_span_days"),
    )


def treatment_risk_tiers(patients: DataFrame) -> DataFrame:
    """Risk tier per treatment from its non-return rate and its share of high-visit patients.

    The 75th percentile is exact (linear interpolation); its aggregation buffer holds one entry
    per distinct visit count, which stays small.
    """
    p75 = patients.agg(F.percentile(F.col("total_visits").cast("double"), 0.75).alias("_p75"))
    df = patients.crossJoin(_one(p75))
    per = df.groupBy("primary_treatment").agg(
        F.count(F.lit(1)).alias("patients"),
        count_if(F.col("returned_patient") == "No").alias("_no"),
        count_if(F.col("total_visits") > F.col("_p75")).alias("_high"),
        F.avg("total_visits").alias("_mv"), F.avg("age").alias("_ma"),
    )
    nr, hv = round_even(pct("_no", "patients"), 1), round_even(pct("_high", "patients"), 1)
    out = per.select("primary_treatment", "patients", nr.alias("non_return_pct"), hv.alias("high_visit_pct"),
                     round_even("_mv", 1).alias("mean_visits"), round_even("_ma", 1).alias("mean_age"))
    n, h = F.col("non_return_pct"), F.col("high_visit_pct")
    points = (F.when(n >= 40, 2).when(n >= 25, 1).otherwise(0) + F.when(h >= 35, 2).when(h >= 20, 1).otherwise(0))
    out = out.withColumn("points", points.cast("int"))
    p = F.col("points")
    return out.withColumn("tier", F.when(p >= 3, "CRITICAL").when(p == 2, "HIGH").when(p == 1, "MEDIUM").otherwise("LOW"))


def visit_stats(patients: DataFrame) -> DataFrame:
    """One row: patient count, mean and sample sd of total_visits."""
    return patients.agg(F.count(F.lit(1)).alias("_n"), F.avg("total_visits").alias("_mean"),
                        F.stddev_samp("total_visits").alias("_sd"))


def visit_outliers(patients: DataFrame, sigma: float = 2.0) -> DataFrame:
    """Patients with total_visits above mean + sigma x sample sd, with z-score and care span."""
    df = patients.crossJoin(_one(visit_stats(patients)))
    out = df.filter(F.col("total_visits") > F.col("_mean") + F.lit(sigma) * F.col("_sd"))
    return out.select(
        "patient_id", "primary_treatment", "total_visits",
        round_even((F.col("total_visits") - F.col("_mean")) / F.col("_sd"), 2).alias("z_score"),
        care_span().cast("int").alias("care_span_days"),
    )


def low_engagement(patients: DataFrame) -> DataFrame:
    """Patients whose care span is above its 75th percentile yet with at most two visits."""
    p75 = patients.agg(F.percentile(care_span().cast("double"), 0.75).alias("_p75"))
    df = patients.crossJoin(_one(p75))
    return df.filter((care_span() > F.col("_p75")) & (F.col("total_visits") <= 2)).select(
        "patient_id", "primary_treatment", "total_visits", care_span().cast("int").alias("care_span_days"))


def visit_distribution(patients: DataFrame, sigma: float = 2.0) -> DataFrame:
    """One row describing the distribution of visits per patient."""
    v = F.col("total_visits").cast("double")
    stats = patients.agg(
        F.count(F.lit(1)).alias("patients"), F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"),
        F.min("total_visits").alias("min_visits"), F.max("total_visits").alias("max_visits"),
        F.percentile(v, [0.5, 0.75, 0.9, 0.95, 0.99]).alias("_p"),
    )
    thr = F.col("_mean") + F.lit(sigma) * F.col("_sd")
    df = patients.crossJoin(_one(stats.select("_mean", "_sd")))
    outl = df.agg(count_if(F.col("total_visits") > thr).alias("outliers"))
    low = low_engagement(patients).agg(F.count(F.lit(1)).alias("low_engagement"))
    out = stats.crossJoin(outl).crossJoin(low)
    return out.select(
        "patients", round_even("_mean", 2).alias("mean"), round_even("_sd", 2).alias("sd"),
        round_even(thr, 2).alias("threshold"), "min_visits", "max_visits",
        *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p75", "p90", "p95", "p99"])],
        "outliers", round_even(pct("outliers", "patients"), 1).alias("outlier_pct"), "low_engagement",
    )


def outliers_by_treatment(outliers: DataFrame) -> DataFrame:
    """Per treatment with outliers: count, mean [1, half even] and max visits."""
    return outliers.filter(F.col("primary_treatment").isNotNull()).groupBy("primary_treatment").agg(
        F.count(F.lit(1)).alias("outliers"), round_even(F.avg("total_visits"), 1).alias("mean_visits"),
        F.max("total_visits").alias("max_visits"))


def cohort_deltas(patients: DataFrame, reviews: DataFrame, sigma: float = 2.0) -> DataFrame:
    """Recent minus early patients (split at the median first visit) and burst days on each
    side of the median review date."""
    med = patients.agg(F.percentile(F.unix_date("first_visit_date").cast("double"), 0.5).alias("_med"))
    p = patients.crossJoin(_one(med)).withColumn("_early", F.unix_date("first_visit_date") <= F.col("_med"))

    def side(early: bool) -> list[Column]:
        sel = F.col("_early") if early else ~F.col("_early")
        tag = "e" if early else "r"
        return [
            count_if(sel).alias(f"_{tag}n"),
            count_if(sel & (F.col("returned_patient") == "Yes")).alias(f"_{tag}yes"),
            count_if(sel & (F.col("returned_patient") == "No") & (F.col("total_visits") == 1)).alias(f"_{tag}drop"),
            F.avg(F.when(sel, F.col("total_visits"))).alias(f"_{tag}mean"),
        ]

    pa = p.agg(*side(True), *side(False))
    ret = lambda t: F.coalesce(pct(f"_{t}yes", f"_{t}n"), F.lit(0.0))
    pa = pa.select(
        round_even(ret("r") - ret("e"), 1).alias("retention_delta"),
        (F.col("_rdrop") - F.col("_edrop")).cast("bigint").alias("single_dropout_delta"),
        round_even(F.coalesce("_rmean", F.lit(0.0)) - F.coalesce("_emean", F.lit(0.0)), 2).alias("mean_visits_delta"),
    )
    dated = reviews.filter(F.col("review_date").isNotNull())
    rmed = dated.agg(F.percentile(F.unix_date("review_date").cast("double"), 0.5).alias("_rmed"))
    daily = dated.groupBy("review_date").agg(F.count(F.lit(1)).alias("_n"))
    dstats = daily.agg((F.avg("_n") + F.lit(sigma) * F.stddev_samp("_n")).alias("_thr"))
    flagged = daily.crossJoin(_one(dstats)).crossJoin(_one(rmed)).filter(F.col("_n") > F.col("_thr"))
    early = F.unix_date("review_date") <= F.col("_rmed")
    ba = flagged.agg(count_if(early).alias("early_bursts"), count_if(~early).alias("recent_bursts"))
    return pa.crossJoin(ba)


def retention_cohorts(visits: DataFrame) -> DataFrame:
    """Patients of each first-visit month and how many of them came in every later month.

    One row per cohort and month up to the latest month with any visit, months without visits
    included.  A patient's months are folded into one set before the shuffle, so repeated rows and
    several visits in a month count once, and no patient gets longer than the calendar."""
    number = F.year("visit_date") * 12 + F.month("visit_date") - 1
    months = visits.filter("patient_id is not null and visit_date is not null").groupBy("patient_id").agg(
        F.collect_set(number).alias("_months"))
    seen = months.select(F.array_min("_months").alias("_first"), F.explode("_months").alias("_month")) \
        .groupBy("_first", "_month").agg(F.count(F.lit(1)).alias("active"))
    latest = F.max(F.max("_month")).over(Window.partitionBy())
    sizes = seen.groupBy("_first").agg(F.max(F.when(F.col("_month") == F.col("_first"), F.col("active"))).alias("patients"),
                                       latest.alias("_latest"))
    grid = sizes.select("_first", "patients", F.explode(F.sequence("_first", "_latest")).alias("_month"))
    active = F.coalesce("active", F.lit(0))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1)
    return grid.join(seen, ["_first", "_month"], "left").select(
        cohort.alias("cohort"), (F.col("_month") - F.col("_first")).cast("int").alias("months_since"), "patients",
        active.alias("active"), pct(active, "patients").alias("active_pct"))


def review_breakdowns(reviews: DataFrame) -> DataFrame:
    """Review count and unrounded mean rating by label and by rating."""
    by_label = reviews.groupBy(F.col("label").alias("value")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"))
    by_rating = reviews.groupBy(F.col("rating").cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"))
    return by_label.select(F.lit("label").alias("dimension"), "*").unionByName(
        by_rating.select(F.lit("rating").alias("dimension"), "*"))


def patient_slice(patients: DataFrame, treatment: str | None = None, returned: str | None = None,
                  gender: str | None = None) -> DataFrame:
    """At-risk patients (never returned, one visit) of a filtered slice, with slice figures."""
    df = patients
    if treatment is not None:
        df = df.filter(F.col("primary_treatment") == treatment)
    if returned is not None:
        df = df.filter(F.col("returned_patient") == returned)
    if gender is not None:
        df = df.filter(F.col("gender") == gender)
    kpi = df.agg(
        F.count(F.lit(1)).alias("slice_total"),
        count_if(F.col("returned_patient") == "Yes").alias("slice_returned"),
        count_if(F.col("total_visits") == 1).alias("slice_one_time"),
    ).withColumn("retention_pct", round_even(pct("slice_returned", "slice_total"), 1))
    risk = df.filter((F.col("returned_patient") == "No") & (F.col("total_visits") == 1))
    return risk.select("patient_id", "age", "last_visit_date").crossJoin(_one(kpi))


def top_treatments(visits: DataFrame, cohort: DataFrame, k: int = 8) -> DataFrame:
    """The k most visited treatments among the visits of a cohort of patients."""
    per = visits.join(cohort.select("patient_id"), "patient_id", "left_semi") \
        .filter(F.col("treatment_type").isNotNull()) \
        .groupBy("treatment_type").agg(F.count(F.lit(1)).alias("visits"))
    top = per.orderBy(F.col("visits").desc(), F.col("treatment_type").asc()).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("visits").desc(), F.col("treatment_type").asc())).cast("int"))


def overview_kpis(patients: DataFrame, visits: DataFrame, reviews: DataFrame, burst_days: DataFrame,
                  classified: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row of headline figures across patients, visits and reviews."""
    pa = patients.agg(F.count(F.lit(1)).alias("patients"),
                      count_if(F.col("returned_patient") == "Yes").alias("_yes"))
    fq = followup_risk_queue(patients, policy).agg(F.count(F.lit(1)).alias("followup_queue"))
    va = visits.agg(F.count(F.lit(1)).alias("visits"))
    ra = classified.agg(
        F.count(F.lit(1)).alias("reviews"),
        round_even(F.avg("rating"), 2).alias("mean_rating"),
        count_if(L.is_complaint("label", policy)).alias("complaints"),
        count_if(F.col("label") == "Treatment").alias("treatment_reviews"),
        count_if(F.col("severity") == "Critical").alias("critical"),
        count_if(F.col("severity") == "High").alias("high"),
    )
    ba = burst_days.agg(count_if(F.col("burst")).alias("burst_days"))
    df = pa.crossJoin(fq).crossJoin(va).crossJoin(ra).crossJoin(ba)
    return df.select(
        "patients", "visits", "reviews",
        round_even(pct("_yes", "patients"), 1).alias("retention_pct"),
        round_even(div("visits", "patients"), 2).alias("visits_per_patient"),
        "followup_queue", round_even(pct("followup_queue", "patients"), 1).alias("followup_pct"),
        "burst_days", "mean_rating", "complaints", "treatment_reviews", "critical", "high",
    )


def patient_reconciliation(patients: DataFrame, visits: DataFrame) -> DataFrame:
    """Patients whose stored visit figures disagree with their recorded visits, and what differs.

    Covers ids of either table.  An id that only ``visits`` knows is an ``unknown_patient`` and has no figure
    that could differ; a patient without recorded visits has 0 of them, and both dates differ."""
    recorded = visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_visits"), F.min("visit_date").alias("first_visit"), F.max("visit_date").alias("last_visit"))
    stored = patients.select("patient_id", "total_visits", "first_visit_date", "last_visit_date", "returned_patient", F.lit(True).alias("_known"))
    both = stored.join(recorded, "patient_id", "full_outer").withColumn("visits", F.coalesce("_visits", F.lit(0)).cast("bigint"))
    unknown, none = F.col("_known").isNull(), F.col("visits") == 0
    expected = {
        "count_differs": ~F.col("total_visits").eqNullSafe(F.col("visits")),
        "first_differs": none | ~F.col("first_visit_date").eqNullSafe(F.col("first_visit")),
        "last_differs": none | ~F.col("last_visit_date").eqNullSafe(F.col("last_visit")),
        "returned_differs": ~F.col("returned_patient").eqNullSafe(F.when(F.col("visits") > 1, "Yes").otherwise("No")),
    }
    out = both.select("patient_id", "visits", "first_visit", "last_visit", unknown.alias("unknown_patient"),
                      *[(~unknown & differs).alias(name) for name, differs in expected.items()])
    return out.filter(" or ".join(["unknown_patient", *expected]))
