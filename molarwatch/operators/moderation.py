"""Moderation scoring, queues, summaries, incoming-review scoring, appeals and capacity.

Every review gets a risk level, severity, priority and tier from the policy, and a risk score
from its topic weight, rating, recency and the reviewer's history.  The moderation queue numbers
all reviews worst first; the case queue keeps the Critical and High ones for analysts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.functions import labels as L
from molarwatch.functions.numeric import count_if, div, pct, round_even, round_up
from molarwatch.functions.text import is_blank, preview
from molarwatch.operators.numbering import positions
from molarwatch.operators.stats import seeded_order, with_texts
from molarwatch.policy import DEFAULT_POLICY, Policy


def _date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def classify_severity(reviews: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add risk_level, severity, priority and tier from the label and rating."""
    return (
        reviews.withColumn("risk_level", L.risk_level("label", policy))
        .withColumn("severity", L.severity("label", "rating", policy))
        .withColumn("priority", L.priority("severity", policy))
        .withColumn("tier", L.tier("severity", policy))
    )


def reviewer_history(reviews: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per non-null reviewer_name (exact): review count, mean rating and the repeat-low-rater flag.

    A repeat low rater has more than one review and a mean rating below 3.  The aggregate is
    computed map-side first, so a reviewer holding a large share of rows costs no single task.
    """
    return (
        reviews.filter(F.col("reviewer_name").isNotNull())
        .groupBy("reviewer_name")
        .agg(F.count(F.lit(1)).alias("reviewer_reviews"), F.avg("rating").alias("reviewer_mean"))
        .withColumn(
            "repeat_low_rater",
            (F.col("reviewer_reviews") >= policy.repeat_min_reviews)
            & F.coalesce(F.col("reviewer_mean") < policy.repeat_max_mean, F.lit(False)),
        )
    )


def with_history(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each review to its reviewer's history; anonymous rows get no history."""
    return reviews.join(history, "reviewer_name", "left")


def join_accounts(rows: DataFrame, accounts: DataFrame, size: str, row_key: str, share: int = 1000) -> DataFrame:
    """Left join of ``rows`` with a table of accounts on ``reviewer_name``, whoever wrote most rows.

    Accounts whose ``size`` is over 1/``share`` of the total are fewer than ``share``, so they are
    broadcast.  Only rows by other names are shuffled by name; the rest are spread by ``row_key``.
    It needs no statistics of ``rows``, so a stream can use it.  ``accounts`` is read several times and
    should be a stored table."""
    values = [c for c in accounts.columns if c != "reviewer_name"]
    total = accounts.agg(F.sum(size).alias("_all"))
    large = accounts.crossJoin(F.broadcast(total)).filter(F.col(size) * share > F.col("_all"))
    large = large.select("reviewer_name", F.struct(*values).alias("_large"))
    by_name = accounts.select(F.col("reviewer_name").alias("_key"), F.struct(*values).alias("_other"))
    spread = F.concat(F.lit("\0"), F.col(row_key).cast("string"))
    key = F.coalesce(F.when(F.col("_large").isNull(), F.col("reviewer_name")), spread)
    joined = rows.join(F.broadcast(large), "reviewer_name", "left").withColumn("_key", key).join(by_name, "_key", "left")
    found = F.coalesce("_large", "_other")
    return joined.select(*rows.columns, *(found[c].alias(c) for c in values))


def score_expr(weight: Column, rating: Column, recent: Column, repeat: Column,
               policy: Policy = DEFAULT_POLICY) -> Column:
    """weight x (6 - rating) x recency multiplier x repeat multiplier, unrounded."""
    return (
        weight.cast("double") * (F.lit(6) - rating).cast("double")
        * F.when(recent, F.lit(policy.recent_multiplier)).otherwise(F.lit(1.0))
        * F.when(repeat, F.lit(policy.repeat_multiplier)).otherwise(F.lit(1.0))
    )


def is_recent(date_col: Column, as_of, days: int, include_future: bool = True) -> Column:
    """Date at most ``days`` days before ``as_of`` (or after it, when ``include_future``)."""
    age = F.datediff(_date(as_of), date_col)
    cond = age <= days if include_future else age.between(0, days)
    return F.coalesce(cond, F.lit(False))


def risk_score(reviews: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Severity columns plus weight, recency and repeat flags and risk_score [2, half even]."""
    hist = reviewer_history(reviews, policy).select("reviewer_name", "repeat_low_rater")
    df = with_history(classify_severity(reviews, policy), hist)
    recent = is_recent(F.col("review_date"), as_of, policy.recent_days)
    repeat = F.coalesce(F.col("repeat_low_rater"), F.lit(False))
    return (
        df.withColumn("weight", L.weight("label", policy))
        .withColumn("recent", recent)
        .withColumn("repeat_low_rater", repeat)
        .withColumn("risk_score", round_even(score_expr(F.col("weight"), F.col("rating"), recent, repeat, policy), 2))
    )


QUEUE_COLUMNS = [
    "review_id", "reviewer_name", "rating", "review_date", "label", "risk_level", "severity",
    "priority", "risk_score", "queue_position", "case_id",
]


URGENT = ("Critical", "High")


def moderation_queue(reviews: DataFrame, as_of, policy: Policy = DEFAULT_POLICY,
                     partitions: int | None = None, urgent_only: bool = False) -> DataFrame:
    """Every review scored and numbered as one queue, worst first.

    Order: severity order, rating ascending, score descending (nulls last in both), review_id.
    Urgent rows come first, so with ``urgent_only`` they alone are sorted and keep their positions.
    """
    scored = (
        risk_score(reviews, as_of, policy)
        .withColumn("_order", L.severity_order("severity", policy))
        .select(*[c for c in QUEUE_COLUMNS if c not in ("queue_position", "case_id")], "_order")
    )
    if urgent_only:
        scored = case_queue(scored)
    order = [F.col("_order").asc(), F.col("rating").asc_nulls_last(),
             F.col("risk_score").desc_nulls_last(), F.col("review_id").asc()]
    numbered = positions(scored, order, name="queue_position", partitions=partitions)
    return numbered.withColumn(
        "case_id", F.format_string("CASE_%04d", F.col("queue_position"))
    ).select(*QUEUE_COLUMNS)


def case_queue(queue: DataFrame) -> DataFrame:
    """The Critical and High rows of the queue, keeping their positions in the full queue."""
    return queue.filter(F.col("severity").isin(*URGENT))


def moderation_metrics(queue: DataFrame) -> DataFrame:
    """One row: totals and shares per risk level, Critical count, mean score of non-safe rows."""
    lvl = F.col("risk_level")
    not_safe = lvl.isNull() | (lvl != "Safe")
    agg = queue.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(lvl == "High Risk").alias("high_risk"),
        count_if(lvl == "Needs Review").alias("needs_review"),
        count_if(lvl == "Safe").alias("safe"),
        count_if(F.col("severity") == "Critical").alias("critical"),
        F.avg(F.when(not_safe, F.col("risk_score"))).alias("_mean"),
    )
    return agg.select(
        "total",
        "high_risk", round_even(pct("high_risk", "total"), 2).alias("high_risk_pct"),
        "needs_review", round_even(pct("needs_review", "total"), 2).alias("needs_review_pct"),
        "safe", round_even(pct("safe", "total"), 2).alias("safe_pct"),
        "critical", round_even("_mean", 2).alias("mean_score"),
    )


def risk_summary(classified: DataFrame) -> DataFrame:
    """Per (label, risk_level): reviews and mean rating [2, half even]."""
    return classified.groupBy("label", "risk_level").agg(
        F.count(F.lit(1)).alias("reviews"), round_even(F.avg("rating"), 2).alias("mean_rating")
    )


def severity_distribution(classified: DataFrame) -> DataFrame:
    """Per severity: reviews and share of all reviews [1, half even]."""
    per = classified.groupBy("severity").agg(F.count(F.lit(1)).alias("reviews"))
    total = classified.agg(F.count(F.lit(1)).alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "severity", "reviews", round_even(pct("reviews", "_total"), 1).alias("share_pct")
    )


def priority_queue(reviews: DataFrame, as_of, k: int = 50, window_days: int = 30,
                   policy: Policy = DEFAULT_POLICY, texts: DataFrame | None = None) -> DataFrame:
    """The k highest-scoring non-positive reviews, with a 30-day recency window, tiered.

    History counts all of a reviewer's reviews, Positive included; anonymous rows get a count
    of 1 and no flag.  The k rows are chosen first, and ``texts`` (``reviews`` if not given) is read for
    those alone.
    """
    hist = reviewer_history(reviews, policy).select("reviewer_name", "reviewer_reviews", "repeat_low_rater")
    cand = reviews.filter(~F.col("label").eqNullSafe("Positive") & F.col("rating").isNotNull())
    df = with_history(cand, hist)
    recent = is_recent(F.col("review_date"), as_of, window_days, include_future=False)
    low = F.coalesce(F.col("repeat_low_rater"), F.lit(False))
    scored = df.select(
        "review_id", "reviewer_name", "label", "rating",
        round_up(score_expr(L.weight("label", policy), F.col("rating"), recent, low, policy), 2).alias("score"),
        F.coalesce(F.col("reviewer_reviews"), F.lit(1)).cast("bigint").alias("reviewer_reviews"),
        low.alias("low_rater"),
    )
    top = with_texts(scored.orderBy(F.col("score").desc(), F.col("review_id").asc()).limit(k),
                     reviews if texts is None else texts).withColumn("preview", preview("review_text", 120))
    w = Window.orderBy(F.col("score").desc(), F.col("review_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "review_id", "reviewer_name", "label", "rating", "score",
        F.when(F.col("score") >= 20, 1).when(F.col("score") >= 10, 2).otherwise(3).cast("int").alias("tier"),
        "reviewer_reviews", "low_rater", "preview",
    )


def weekly_moderation(reviews: DataFrame) -> DataFrame:
    """Per Monday-based week: total, flagged, tier-1 candidates, mean rating, change, running total."""
    from molarwatch.functions.dates import monday_week_key

    lab = F.col("label")
    per = (
        reviews.filter(F.col("review_date").isNotNull())
        .groupBy(monday_week_key("review_date").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            count_if(lab.isNull() | (lab != "Positive")).alias("flagged"),
            count_if((lab == "Treatment") & (F.col("rating") <= 2)).alias("tier1"),
            round_up(F.avg("rating"), 2).alias("mean_rating"),
        )
    )
    w = Window.orderBy("week")
    prev = F.lag("flagged").over(w)
    return per.select(
        "week", "total", "flagged", "tier1", "mean_rating",
        round_up(F.try_divide(F.lit(100.0) * (F.col("flagged") - prev), F.when(prev != 0, prev.cast("double"))), 1)
        .alias("flagged_change_pct"),
        F.sum("flagged").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_flagged"),
    )


def simple_tier(label: Column, rating: Column) -> Column:
    """Treatment rated <=2 Tier 1; Communication or Staff rated <=3 Tier 2; Positive Approved;
    everything else Tier 3."""
    return (
        F.when((label == "Treatment") & (rating <= 2), "Tier 1")
        .when(label.isin("Communication", "Staff") & (rating <= 3), "Tier 2")
        .when(label == "Positive", "Approved")
        .otherwise("Tier 3")
    )


def tier_distribution(reviews: DataFrame) -> DataFrame:
    """Per simple tier: reviews, mean rating [2] and share of all reviews [1], half away from zero."""
    per = reviews.groupBy(simple_tier(F.col("label"), F.col("rating")).alias("tier")).agg(
        F.count(F.lit(1)).alias("reviews"), round_up(F.avg("rating"), 2).alias("mean_rating")
    )
    total = reviews.agg(F.count(F.lit(1)).alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "tier", "reviews", "mean_rating", round_up(pct("reviews", "_total"), 1).alias("share_pct")
    )


def category_risk(reviews: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Risk score per non-positive label from volume, weight, rating, recency and monthly growth."""
    from molarwatch.functions.dates import month_key

    base = reviews.filter(F.col("review_date").isNotNull() & F.col("label").isNotNull()
                          & (F.col("label") != "Positive"))
    recent = is_recent(F.col("review_date"), as_of, policy.recent_days, include_future=False)
    per = base.groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("_mean"),
        count_if(F.col("rating") == 1).alias("one_star"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        count_if(recent).alias("_recent"),
    )
    monthly = base.groupBy("label", month_key("review_date").alias("_month")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("label").orderBy(F.col("_month").desc())
    last_two = (
        monthly.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
        .groupBy("label")
        .agg(F.max(F.when(F.col("_rn") == 1, F.col("_n"))).alias("_last"),
             F.max(F.when(F.col("_rn") == 2, F.col("_n"))).alias("_prev"))
    )
    df = per.join(last_two, "label", "left")
    mean3 = round_up("_mean", 3)
    share3 = round_up(div("_recent", "reviews"), 3)
    growth3 = F.coalesce(round_up(div(F.col("_last") - F.col("_prev"), "_prev"), 3), F.lit(0.0))
    wt = L.weight("label", policy, default=None)
    score = round_up(
        F.col("reviews").cast("double") * wt.cast("double") * (F.lit(5.0) - mean3) / F.lit(4.0)
        * (F.lit(1.0) + share3) * (F.lit(1.0) + growth3), 2)
    out = df.select(
        "label", "reviews", mean3.alias("mean_rating"), "one_star", "first_date", "last_date",
        share3.alias("recent_share"), growth3.alias("growth"), wt.alias("weight"), score.alias("score"),
    )
    rank_w = Window.orderBy(F.col("score").desc_nulls_last())
    return out.withColumn("risk_rank", F.rank().over(rank_w).cast("int")).withColumn(
        "level",
        F.when(F.col("score") >= 30, "CRITICAL").when(F.col("score") >= 15, "HIGH")
        .when(F.col("score") >= 5, "MEDIUM").otherwise("LOW"),
    )


INCOMING_COLUMNS = [
    "submission_id", "reject_reason", "risk_level", "severity", "priority", "tier", "risk_score",
    "recent", "repeat_low_rater", "sla_hours",
]


def reject_reason(policy: Policy = DEFAULT_POLICY, check_label: bool = True) -> Column:
    """The first failed check of a submission, or null when it is accepted."""
    rating = F.col("rating")
    date_ok = F.coalesce(
        F.col("review_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.try_to_date(F.col("review_date"), "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )
    return (
        F.when(is_blank("review_text"), "text")
        .when(is_blank("reviewer_name"), "name")
        .when(rating.isNull() | (rating < 1) | (rating > 5), "rating")
        .when(~L.is_known_label("label", policy) if check_label else F.lit(False), "label")
        .when(~date_ok, "date")
    )


def score_incoming(incoming: DataFrame, history_reviews: DataFrame, as_of,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Validate and score submissions against stored history; rejected rows keep their reason.

    History is the stored review table only (the submission itself is not counted), one row
    per review_id.  Scoring uses the same expressions as the batch queue.
    """
    hist = reviewer_history(history_reviews, policy).select(
        "reviewer_name", F.col("repeat_low_rater").alias("_hist_repeat"))
    subs = incoming.distinct().withColumn("reject_reason", reject_reason(policy))
    return score_submissions(subs.join(hist, "reviewer_name", "left"), as_of, policy)


def score_submissions(df: DataFrame, as_of, policy: Policy = DEFAULT_POLICY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score submissions that carry ``reject_reason`` and, as ``_hist_repeat``, whether stored history
    makes their reviewer a repeat low rater.  Columns named in ``keep`` are passed on."""
    ok = F.col("reject_reason").isNull()
    date = F.try_to_date(F.col("review_date"), "yyyy-MM-dd")
    sev = L.severity("label", "rating", policy)
    recent = is_recent(date, as_of, policy.recent_days)
    repeat = F.coalesce(F.col("_hist_repeat"), F.lit(False))
    score = round_even(score_expr(L.weight("label", policy), F.col("rating"), recent, repeat, policy), 2)

    def accepted(c: Column) -> Column:
        return F.when(ok, c)

    return df.select(
        "submission_id", "reject_reason",
        accepted(L.risk_level("label", policy)).alias("risk_level"),
        accepted(sev).alias("severity"),
        accepted(L.priority(sev, policy)).alias("priority"),
        accepted(L.tier(sev, policy)).alias("tier"),
        accepted(score).alias("risk_score"),
        accepted(recent).alias("recent"),
        accepted(repeat).alias("repeat_low_rater"),
        accepted(L.sla_hours(sev, policy)).alias("sla_hours"), *keep,
    )


def triage_submissions(incoming: DataFrame, model, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each distinct submission with its ``reject_reason`` or, if accepted, the topic that ``model`` reads
    from its text, the severity and priority that follow, and whether a person should check it.

    The submitted topic plays no part.  ``model`` is a fitted ``ReviewClassifier``."""
    needed = ("submission_id", "reviewer_name", "rating", "review_date", "review_text")
    subs = incoming.select(*needed).distinct().withColumn("reject_reason", reject_reason(policy, check_label=False))
    severity = L.severity("prediction", "rating", policy)
    found = {"label": F.col("prediction"), "severity": severity, "priority": L.priority(severity, policy),
             "human_review": F.col("prediction").isin(*policy.human_review_labels)}
    return model.predict(subs).select("submission_id", "reject_reason", *[
        F.when(F.col("reject_reason").isNull(), value).alias(name) for name, value in found.items()])


RISK_LEVELS = ("High Risk", "Needs Review", "Safe")


def policy_backtest(reviews: DataFrame, grid: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reviews per risk level under each candidate policy, against the current policy.

    Reviews are first reduced to counts per (label, rating), a table bounded by the number of
    labels and ratings, and only that is crossed with the small policy grid.
    """
    lab, rating = F.col("label"), F.col("rating")
    cells = reviews.groupBy("label", "rating").agg(F.count(F.lit(1)).alias("_n"))
    others = [x for x in policy.complaint_labels if x != "Treatment"]
    level = (
        F.when((lab == "Treatment") & F.coalesce(rating <= F.col("treatment_threshold"), F.lit(False)), "High Risk")
        .when((lab == "Treatment") | lab.isin(*others), "Needs Review")
        .when((lab == "Neutral") & F.col("route_neutral"), "Needs Review")
        .otherwise("Safe")
    )
    proposed = (
        cells.crossJoin(F.broadcast(grid.select("policy_id", "treatment_threshold", "route_neutral")))
        .groupBy("policy_id", level.alias("level")).agg(F.sum("_n").alias("reviews"))
    )
    current = cells.groupBy(F.coalesce(L.risk_level("label", policy), F.lit("Safe")).alias("level")) \
        .agg(F.sum("_n").alias("current"))
    levels = grid.select("policy_id").crossJoin(
        F.broadcast(reviews.sparkSession.createDataFrame([(x,) for x in RISK_LEVELS], "level string")))
    out = levels.join(proposed, ["policy_id", "level"], "left").join(F.broadcast(current), "level", "left")
    return out.select(
        "policy_id", "level",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("current", F.lit(0)).cast("bigint").alias("current"),
    ).withColumn("change", (F.col("reviews") - F.col("current")).cast("bigint"))


def review_slice(classified: DataFrame, year: int | None = None, max_rating: int | None = None,
                 label: str | None = None, risk: str | None = None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One KPI row for a filtered slice of reviews; zeros and a null mean when it is empty."""
    df = classified
    if year is not None:
        df = df.filter(F.year("review_date") == year)
    if max_rating is not None:
        df = df.filter(F.col("rating") <= max_rating)
    if label is not None:
        df = df.filter(F.col("label") == label)
    if risk is not None:
        df = df.filter(F.col("risk_level") == risk)
    agg = df.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("label") == "Positive").alias("positive"),
        count_if(L.is_complaint("label", policy)).alias("complaints"),
        round_even(F.avg("rating"), 2).alias("mean_rating"),
        count_if(F.col("risk_level") == "High Risk").alias("high_risk"),
        count_if(F.col("risk_level") == "Needs Review").alias("needs_review"),
        count_if(F.col("risk_level") == "Safe").alias("safe"),
    )

    def share(c: str) -> Column:
        return F.coalesce(round_even(pct(c, "total"), 0), F.lit(0.0)).alias(f"{c}_pct")

    return agg.select(
        "total", "positive", share("positive"), "complaints", share("complaints"), "mean_rating",
        "high_risk", share("high_risk"), "needs_review", share("needs_review"), "safe", share("safe"),
    )


def complaint_rating_tiers(reviews: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per complaint label: reviews, mean rating [2, half even] and a risk band on that mean."""
    per = reviews.filter(L.is_complaint("label", policy)).groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"), round_even(F.avg("rating"), 2).alias("mean_rating"))
    m = F.col("mean_rating")
    return per.withColumn("band", F.when(m < 2, "HIGH RISK").when(m < 3, "MODERATE").otherwise("STABLE"))


def with_appeals(reviews: DataFrame, appeals: DataFrame) -> DataFrame:
    """Add the appeal ``status`` and ``outcome`` of each review (``review_id``, ``severity``).

    Appeals count once per appeal_id; a review's outcome is that of its latest appeal (by date,
    then appeal_id).  Appeals on ineligible reviews are ignored.
    """
    latest = appeals.distinct().groupBy("review_id").agg(
        F.max_by("outcome", F.struct("appeal_date", "appeal_id")).alias("_outcome"))
    eligible = F.col("severity").isin(*URGENT)
    status = (F.when(~eligible, "Not Eligible")
              .when(F.col("_outcome").isNotNull(), "Appealed").otherwise("Not Appealed"))
    outcome = F.when(F.col("status") == "Appealed", F.col("_outcome")).otherwise(F.lit("N/A"))
    return (reviews.join(latest, "review_id", "left").withColumn("status", status)
            .withColumn("outcome", outcome).drop("_outcome"))


def appeal_status(queue: DataFrame, appeals: DataFrame) -> DataFrame:
    """Eligibility, appeal status and outcome of every queued review."""
    return with_appeals(queue, appeals).select(
        "case_id", "review_id", "reviewer_name", "review_date", "severity", "priority", "risk_score", "status", "outcome")


def appeal_audit_sample(status: DataFrame, reviews: DataFrame, share: float = 0.15, seed: int = 42) -> DataFrame:
    """A reproducible draw of ``share`` of the appealed cases, rounded half to even, for an audit of
    their decisions.

    Cases are numbered in a seeded hash order, so the draw depends on the cases and the seed alone."""
    appealed = status.filter(F.col("status") == "Appealed").select("case_id", "review_id", "severity", "outcome")
    drawn = positions(appealed, seeded_order("review_id", seed), name="_draw")
    size = drawn.agg(F.bround(F.count(F.lit(1)) * F.lit(share).cast("decimal(9,6)"), 0).alias("_size"))
    drawn = drawn.crossJoin(F.broadcast(size)).filter(F.col("_draw") <= F.col("_size"))
    # Only drawn reviews are kept before repeated rows are dropped, which shuffles their texts.
    audited = reviews.select("review_id", "rating", "label", "review_text").join(drawn.select("review_id"), "review_id", "left_semi").distinct()
    return drawn.join(audited, "review_id").select(
        "case_id", "review_id", "severity", "outcome", "rating", "label", "review_text")


def appeal_summary(status: DataFrame) -> DataFrame:
    """One row: eligible, appealed, upheld, overturned and the observed rates [1, half even]."""
    s, o = F.col("status"), F.col("outcome")
    agg = status.agg(
        count_if(s != "Not Eligible").alias("eligible"),
        count_if(s == "Appealed").alias("appealed"),
        count_if((s == "Appealed") & (o == "Upheld")).alias("upheld"),
        count_if((s == "Appealed") & (o == "Overturned")).alias("overturned"),
    )
    return agg.select(
        "eligible", "appealed", "upheld", "overturned",
        round_even(pct("appealed", "eligible"), 1).alias("appeal_rate"),
        round_even(pct("overturned", "appealed"), 1).alias("overturn_rate"),
    )


def arrival_rate(reviews: DataFrame) -> DataFrame:
    """One row: first and last date, weeks covered, review count and reviews per week."""
    agg = reviews.filter(F.col("review_date").isNotNull()).agg(
        F.min("review_date").alias("first_date"), F.max("review_date").alias("last_date"),
        F.count(F.lit(1)).alias("reviews"))
    weeks = F.datediff("last_date", "first_date").cast("double") / F.lit(7.0)
    return agg.select(
        "first_date", "last_date", round_even(weeks, 1).alias("weeks"), "reviews",
        round_even(div("reviews", F.when(weeks != 0, weeks)), 2).alias("per_week"),
    )


def _severity_counts(queue: DataFrame, policy: Policy) -> list[Column]:
    return [count_if(F.col("severity") == s).alias(s.lower()) for s in policy.severities]


def ops_capacity(queue: DataFrame, reviews: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Workload of the queue in analyst hours, utilisation, analysts needed and the SLA peak."""
    counts = queue.agg(*_severity_counts(queue, policy))
    span = reviews.filter(F.col("review_date").isNotNull()).agg(
        (F.datediff(F.max("review_date"), F.min("review_date")).cast("double") / F.lit(7.0)).alias("_weeks"))
    df = counts.crossJoin(span)
    mins = policy.handling_minutes
    total = sum((F.col(s.lower()) * F.lit(mins[s]) for s in policy.severities), F.lit(0)).cast("double") / F.lit(60.0)
    weekly = div(total, F.when(F.col("_weeks") != 0, F.col("_weeks")))
    util = F.lit(100.0) * weekly / F.lit(policy.analyst_week_hours)
    p1 = F.col("critical").cast("double") * F.lit(mins["Critical"]) / F.lit(60.0)
    p2 = F.col("high").cast("double") * F.lit(mins["High"]) / F.lit(60.0)
    p1a = F.ceil(p1 / F.lit(float(policy.sla_hours["Critical"]))).cast("int")
    p2a = F.ceil(p2 / F.lit(float(policy.sla_hours["High"]))).cast("int")
    return df.select(
        "critical", "high", "medium", "low", "safe",
        round_even(total, 1).alias("total_hours"),
        round_even(weekly, 2).alias("weekly_hours"),
        round_even(util, 1).alias("utilisation_pct"),
        F.greatest(F.lit(1), F.ceil(util / F.lit(100.0)).cast("int")).alias("analysts"),
        round_even(p1, 2).alias("p1_hours"), p1a.alias("p1_analysts"),
        round_even(p2, 2).alias("p2_hours"), p2a.alias("p2_analysts"),
        F.greatest(p1a, p2a).alias("peak_analysts"),
    )


def backlog_clearance(queue: DataFrame, staffing: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Hours to clear the Critical, High and Medium backlog under each staffing scenario."""
    counts = queue.agg(*_severity_counts(queue, policy))
    df = staffing.crossJoin(F.broadcast(counts))
    rate = F.lit(60.0) / F.col("minutes_per_case") * F.col("analysts")
    ch = round_even(F.col("critical") / rate, 1)
    hh = round_even((F.col("critical") + F.col("high")) / rate, 1)
    mh = round_even((F.col("critical") + F.col("high") + F.col("medium")) / rate, 1)
    out = df.select("scenario_id", round_even(rate, 1).alias("cases_per_hour"), ch.alias("critical_hours"),
                    hh.alias("high_hours"), mh.alias("medium_hours"))
    return out.withColumn(
        "status",
        F.when(F.col("critical_hours") > policy.sla_hours["Critical"], "SLA BREACH")
        .when(F.col("high_hours") > policy.sla_hours["High"], "P2 AT RISK").otherwise("SLA HEALTHY"),
    )
