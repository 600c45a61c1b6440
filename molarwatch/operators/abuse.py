"""Abuse detection: review bursts, repeat and suspicious reviewers, account enforcement and
duplicate reviews.

Daily series are aggregated before any window runs, so windows see one row per active day.
Per-reviewer work is a hash aggregate with map-side combining: a reviewer holding a large share
of all rows (such as an "Anonymous" handle) is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

import difflib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.functions import labels as L
from molarwatch.functions.numeric import count_if, div, pct, round_even, round_up
from molarwatch.functions.text import normalise_text, preview
from molarwatch.operators.moderation import URGENT, classify_severity, join_accounts, reject_reason
from molarwatch.policy import DEFAULT_POLICY, Policy
from molarwatch.session import work_dir


def _dated(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("review_date").isNotNull())


def _named(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("reviewer_name").isNotNull())


# ---------------------------------------------------------------- bursts

def daily_counts(reviews: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per active day: reviews, mean rating, complaints, complaint % and top label."""
    return _dated(reviews).groupBy(F.col("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        count_if(L.is_complaint("label", policy)).alias("complaints"),
        F.mode("label", True).alias("top_label"),
    ).withColumn("complaint_pct", round_even(pct("complaints", "reviews"), 1))


def daily_bursts(reviews: DataFrame, sigma: float = 2.0, lookback: int = 7,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Daily volume with a static (mean + sigma sd) and a rolling (2x previous days) burst flag.

    The rolling baseline is the mean of the previous ``lookback`` active days (the overall daily
    mean on the first day), rounded to 2 places.  Windows run over per-day rows.
    """
    daily = daily_counts(reviews, policy)
    stats = daily.agg(F.avg("reviews").alias("_mean"), F.stddev_samp("reviews").alias("_sd"))
    df = daily.crossJoin(F.broadcast(stats))
    w = Window.orderBy("day")
    prior = F.avg("reviews").over(w.rowsBetween(-lookback, -1))
    baseline = round_even(F.coalesce(prior, F.col("_mean")), 2)
    static = F.coalesce(F.col("reviews") > F.col("_mean") + F.lit(sigma) * F.col("_sd"), F.lit(False))
    out = df.select("day", "reviews", "mean_rating", "complaints", "complaint_pct", "top_label",
                    baseline.alias("baseline"), static.alias("static_burst"))
    out = out.withColumn("rolling_burst", F.col("reviews") > F.lit(2.0) * F.col("baseline"))
    return out.withColumn("burst", F.col("static_burst") | F.col("rolling_burst"))


def burst_summary(reviews: DataFrame, sigma: float = 2.0, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: active days, mean and threshold, and counts of each kind of burst day."""
    days = daily_bursts(reviews, sigma, policy=policy)
    return days.agg(
        F.count(F.lit(1)).alias("days"),
        round_even(F.avg("reviews"), 2).alias("mean_daily"),
        round_even(F.avg("reviews") + F.lit(sigma) * F.stddev_samp("reviews"), 2).alias("threshold"),
        count_if(F.col("static_burst")).alias("static_bursts"),
        count_if(F.col("rolling_burst")).alias("rolling_bursts"),
        count_if(F.col("burst")).alias("bursts"),
        count_if(F.col("burst") & (F.col("complaint_pct") > 50)).alias("complaint_bursts"),
    )


def burst_status(reviews: DataFrame, window: int = 7) -> DataFrame:
    """Days at or above 2x (ELEVATED) or 3x (BURST DETECTED) their trailing baseline.

    The baseline is the mean of the day and the ``window - 1`` active days before it, rounded to
    2 places, and is what both the ratio and the status compare against.
    """
    daily = _dated(reviews).groupBy(F.col("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        count_if(F.col("rating") <= 2).alias("low"),
        round_up(F.avg("rating"), 2).alias("mean_rating"),
    )
    w = Window.orderBy("day")
    df = daily.select(
        "*",
        round_up(F.avg("reviews").over(w.rowsBetween(-(window - 1), 0)), 2).alias("baseline"),
        (F.col("reviews") - F.lag("reviews").over(w)).cast("bigint").alias("change"),
    )
    n, b = F.col("reviews"), F.col("baseline")
    status = F.when(n >= F.lit(3) * b, "BURST DETECTED").when(n >= F.lit(2) * b, "ELEVATED")
    return df.select(
        "day", "reviews", "baseline", round_up(div(n, F.when(b != 0, b)), 2).alias("ratio"),
        "change", "low", "mean_rating", status.alias("status"),
    ).filter(F.col("status").isNotNull())


# ---------------------------------------------------------------- reviewers

def repeat_reviewers(reviews: DataFrame) -> DataFrame:
    """Reviewers with more than one review, ranked by volume, with a risk pattern.

    The list of labels is put together by day first and then by reviewer, so a name on many reviews
    needs no array of them all.  The rank comes from a histogram of review counts (one row per distinct
    count), so no window spans all reviewers.
    """
    lab = F.col("label")
    labelled = F.when(lab.isNotNull(), F.struct(F.col("review_id").alias("i"), lab.alias("l")))
    days = _named(reviews).groupBy("reviewer_name", "review_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"), F.count("rating").alias("_rated"),
        F.min("rating").alias("_min"), F.max("rating").alias("_max"), count_if(F.col("rating") <= 2).alias("_low"),
        count_if(lab == "Treatment").alias("_treatment"), F.array_sort(F.collect_list(labelled)).alias("_day"))
    text = F.array_join(F.transform("_day", lambda s: s["l"]), ", ")
    per = days.groupBy("reviewer_name").agg(
        F.sum("_n").alias("reviews"),
        (F.sum("_sum") / F.sum("_rated")).alias("_mean"),
        (F.max("_max") - F.min("_min")).cast("int").alias("spread"),
        F.datediff(F.max("review_date"), F.min("review_date")).cast("int").alias("span_days"),
        F.sum("_low").alias("low"),
        F.sum("_treatment").alias("treatment"),
        F.collect_list(F.when(F.size("_day") > 0, F.struct(F.col("review_date").alias("d"), text.alias("l")))).alias("_labels"),
    ).filter(F.col("reviews") > 1)
    hist = per.groupBy("reviews").agg(F.count(F.lit(1)).alias("_k"))
    hist = hist.withColumn(
        "volume_rank",
        (F.coalesce(F.sum("_k").over(Window.orderBy(F.col("reviews").desc())
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int"),
    ).drop("_k")
    df = per.join(F.broadcast(hist), "reviews", "left")
    mean = round_up("_mean", 2)
    labels = F.array_join(F.transform(F.array_sort("_labels"), lambda s: s["l"]), ", ")
    out = df.select("reviewer_name", "reviews", "volume_rank", mean.alias("mean_rating"), "spread",
                    "span_days", "low", "treatment", labels.alias("labels"))
    m = F.col("mean_rating")
    pattern = (F.when((F.col("reviews") >= 3) & (m < 2.5), "HIGH RISK")
               .when((F.col("treatment") > 0) & (m < 3), "MEDIUM RISK")
               .when(F.col("spread") >= 3, "REVIEW INCONSISTENCY").otherwise("MONITOR"))
    return out.withColumn("pattern", pattern)


def suspicious_reviewers(reviews: DataFrame) -> DataFrame:
    """Four behavioural flags per reviewer (same-day, equal ratings, prolific, polarised)."""
    named = _named(reviews)
    r = F.col("rating")
    per = named.groupBy("reviewer_name").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(r).alias("_mean"),
        F.min(r).alias("_min"), F.max(r).alias("_max"),
        F.max(F.when(r <= 2, True)).alias("_has_low"), F.max(F.when(r >= 4, True)).alias("_has_high"),
        F.countDistinct("review_date").alias("active_days"),
        F.countDistinct("label").alias("distinct_labels"),
    )
    busiest = named.filter(F.col("review_date").isNotNull()).groupBy("reviewer_name", "review_date") \
        .agg(F.count(F.lit(1)).alias("_n")).groupBy("reviewer_name").agg(F.max("_n").alias("busiest_day"))
    df = per.join(busiest, "reviewer_name", "left")
    same_day = F.coalesce(F.col("busiest_day") > 1, F.lit(False))
    equal = (F.col("reviews") > 1) & F.coalesce(F.col("_min") == F.col("_max"), F.lit(False))
    prolific = F.col("reviews") >= 3
    polar = F.coalesce(F.col("_has_low"), F.lit(False)) & F.coalesce(F.col("_has_high"), F.lit(False))
    out = df.select(
        "reviewer_name", "reviews", round_even("_mean", 2).alias("mean_rating"),
        (F.col("_max") - F.col("_min")).cast("int").alias("rating_range"),
        F.coalesce(F.col("busiest_day"), F.lit(0)).cast("bigint").alias("busiest_day"),
        "active_days", "distinct_labels",
        same_day.alias("same_day"), equal.alias("equal_ratings"), prolific.alias("prolific"), polar.alias("polarised"),
    )
    flags = sum((F.col(c).cast("int") for c in ("same_day", "equal_ratings", "prolific", "polarised")), F.lit(0))
    out = out.withColumn("flags", flags.cast("int"))
    f = F.col("flags")
    return out.withColumn("level", F.when(f >= 3, "High").when(f == 2, "Medium").when(f == 1, "Low").otherwise("Clean"))


def suspicion_summary(suspicious: DataFrame) -> DataFrame:
    """One row: reviewers, those with two or more flags and their share, and totals per flag."""
    agg = suspicious.agg(
        F.count(F.lit(1)).alias("reviewers"),
        count_if(F.col("flags") >= 2).alias("flagged"),
        *[count_if(F.col(c)).alias(c) for c in ("same_day", "equal_ratings", "prolific", "polarised")],
    )
    return agg.select("reviewers", "flagged", round_even(pct("flagged", "reviewers"), 1).alias("flagged_pct"),
                      "same_day", "equal_ratings", "prolific", "polarised")


ACTIONS = (("Suspended", 6.0), ("Restricted", 4.0), ("Warning", 2.0))


def enforcement_action(score: Column) -> Column:
    """>=6 Suspended, >=4 Restricted, >=2 Warning, else None."""
    expr = None
    for name, floor in ACTIONS:
        expr = F.when(score >= floor, name) if expr is None else expr.when(score >= floor, name)
    return expr.otherwise("None")


def account_risk(reviews: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Enforcement score and action per reviewer account.

    score = max(reviews - 1, 0) + 1 (mean rating <= 2.5) + 1.5 (equal ratings) + 1 (a review on a
    burst day).  Burst days are one row per calendar day, a table whose size is bounded by the
    calendar, so they are broadcast.
    """
    burst_days = daily_bursts(reviews, policy=policy).filter(F.col("burst")).select(F.col("day").alias("review_date"))
    named = _named(reviews)
    on_burst = named.select("reviewer_name", "review_date").join(F.broadcast(burst_days), "review_date", "left_semi") \
        .select("reviewer_name").distinct().withColumn("on_burst_day", F.lit(True))
    sus = suspicious_reviewers(reviews).select("reviewer_name", "equal_ratings")
    per = named.groupBy("reviewer_name").agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"))
    df = per.join(sus, "reviewer_name", "left").join(on_burst, "reviewer_name", "left")
    low = F.coalesce(F.col("mean_rating") <= 2.5, F.lit(False))
    burst = F.coalesce(F.col("on_burst_day"), F.lit(False))
    equal = F.coalesce(F.col("equal_ratings"), F.lit(False))
    score = (F.greatest(F.col("reviews") - 1, F.lit(0)).cast("double")
             + F.when(low, 1.0).otherwise(0.0) + F.when(equal, 1.5).otherwise(0.0) + F.when(burst, 1.0).otherwise(0.0))
    out = df.select("reviewer_name", "reviews", "mean_rating", low.alias("low_mean"), equal.alias("equal_ratings"),
                    burst.alias("on_burst_day"), round_even(score, 2).alias("score"))
    return out.withColumn("action", enforcement_action(F.col("score")))


# What becomes of an accepted submission, by its account's action; a warning restricts nothing.
ROUTES = {"Suspended": "Blocked", "Restricted": "Manual Review"}


def route_submissions(incoming: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each distinct submission with its ``reject_reason``, its account's ``action`` and the ``decision``:
    Rejected, Blocked, Manual Review or Published.

    ``accounts`` is a stored ``account_risk`` table.  Names must match it exactly; a name that it lacks
    has the action None.  Submissions never count against their own account."""
    subs = incoming.distinct().withColumn("reject_reason", reject_reason(policy))
    known = join_accounts(subs, accounts.select("reviewer_name", "reviews", "action"), "reviews", "submission_id").drop("reviews")
    decision = F.when(F.col("reject_reason").isNotNull(), "Rejected")
    for action, route in ROUTES.items():
        decision = decision.when(F.col("action") == action, route)
    return known.withColumn("action", F.coalesce("action", F.lit("None"))).withColumn("decision", decision.otherwise("Published"))


def burst_incidents(reviews: DataFrame, policy: Policy = DEFAULT_POLICY, texts: DataFrame | None = None) -> DataFrame:
    """One row per burst day: its figures, and how far other signals back up the alarm.

    ``accounts`` and ``restricted_accounts`` count the names that posted that day, ``copied`` the reviews
    whose text another review shares, ``cases`` those of Critical or High severity.  Burst days are
    bounded by the calendar and broadcast, so only their reviews are joined with the other reports.
    ``texts`` holds the reviews' names and texts if ``reviews`` does without, so that only the search for
    copies moves them."""
    days = daily_bursts(reviews, policy=policy).filter("burst").select(
        "day", "reviews", "baseline", "complaint_pct", "top_label", (F.col("static_burst") & F.col("rolling_burst")).alias("both_methods"),
        (F.col("complaint_pct") > 50).alias("complaint_heavy"))
    posted = classify_severity(reviews, policy).join(F.broadcast(days.select(F.col("day").alias("review_date"))), "review_date", "left_semi")
    copies = exact_duplicates(reviews if texts is None else texts).select("review_id", F.lit(1).alias("_copied"))
    marks = posted.join(copies, "review_id", "left").groupBy(F.col("review_date").alias("day")).agg(
        F.count("_copied").alias("copied"), count_if(F.col("severity").isin(*URGENT)).alias("cases"))
    restricted = account_risk(reviews, policy).filter(F.col("action").isin(*ROUTES)).select("reviewer_name", F.lit(1).alias("_restricted"))
    names = _named(posted).select(F.col("review_date").alias("day"), "reviewer_name").distinct()
    names = names.join(restricted, "reviewer_name", "left").groupBy("day").agg(
        F.count("*").alias("accounts"), F.count("_restricted").alias("restricted_accounts"))
    counts = ("accounts", "restricted_accounts", "copied", "cases")
    return days.join(names, "day", "left").join(marks, "day", "left").select(
        *days.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))


def account_actions(accounts: DataFrame) -> DataFrame:
    """Number of accounts per enforcement action of ``account_risk``, actions without any included."""
    actions = accounts.sparkSession.createDataFrame([("None",), *((name,) for name, _ in ACTIONS)], "action string")
    per = accounts.groupBy("action").agg(F.count(F.lit(1)).alias("_n"))
    return actions.join(F.broadcast(per), "action", "left").select("action", F.coalesce("_n", F.lit(0)).alias("accounts"))


# ---------------------------------------------------------------- duplicates

def text_fingerprints(reviews: DataFrame, width: int = 40) -> DataFrame:
    """Normalised text (lower case, single spaces, trimmed; '' for null) and its fingerprint."""
    norm = normalise_text("review_text")
    return reviews.select("review_id", norm.alias("normalised"), F.substring(norm, 1, width).alias("fingerprint"))


def exact_duplicates(reviews: DataFrame) -> DataFrame:
    """Every review whose non-empty normalised text is shared with another review.

    Texts are grouped by a SHA-256 digest, so the shuffle carries 32-byte keys, not whole texts.
    """
    df = reviews.select("review_id", "reviewer_name", normalise_text("review_text").alias("normalised")) \
        .filter(F.col("normalised") != "").withColumn("_h", F.sha2(F.col("normalised"), 256))
    groups = df.groupBy("_h").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)
    return df.join(groups, "_h", "inner").select(
        "review_id", "reviewer_name", "normalised", "group_size", F.lit(1.0).alias("similarity"))


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings, by the bit-parallel method:
    one big-integer step per character of ``a`` over a bit mask of ``b``'s positions."""
    common = 0  # what the strings begin with alike is part of some longest one
    for x, y in zip(a, b):
        if x != y:
            break
        common += 1
    a, b = a[common:], b[common:]
    if not a or not b:
        return common
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return common + len(b) - v.bit_count()


SMALL = 40_000  # product of two lengths up to which difflib is the faster way


def matched_length(a: str, b: str) -> int:
    """Total length of difflib's matching blocks of two texts, none of their characters ignored.

    difflib takes time in proportion to the product of both lengths for each block.  Here the windows
    of 1, 2, 4, ... characters are numbered, equal ones alike, so that a longest common block is found
    by comparing numbers.  What lies between long blocks is short and left to difflib."""
    if len(a) * len(b) <= SMALL:
        return sum(block.size for block in difflib.SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
    at_b = len(a)
    windows = [np.unique(np.frombuffer((a + b).encode("utf-32-le"), np.uint32), return_inverse=True)[1]]
    marked = np.zeros(len(a) + len(b), bool)

    def common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Which window numbers of ``x`` are also in ``y``."""
        marked[y] = True
        found = marked[x]
        marked[y] = False
        return found

    def longest(a_from: int, a_to: int, b_from: int, b_to: int) -> tuple[int, int, int]:
        """Start in ``a``, start in ``b`` and length of the longest common block, the earliest in ``a``, then in ``b``."""
        x, y, level = np.arange(a_from, a_to), np.arange(b_from, b_to) + at_b, 0
        size, starts = 0, (x, y)
        while True:  # the largest power of two that a common block reaches
            both = common(windows[level][x], windows[level][y])
            if not both.any():
                break
            y = y[common(windows[level][y], windows[level][x])]
            x, size = x[both], 1 << level
            starts, level = (x, y), level + 1
            x, y = x[x + 2 * size <= a_to], y[y + 2 * size <= b_to + at_b]
            if not len(x) or not len(y):
                break
            if level == len(windows):
                last = windows[-1].astype(np.int64)
                windows.append(np.unique(last[:-size] * len(marked) + last[size:], return_inverse=True)[1])
        if not size:
            return a_from, b_from, 0
        (x, y), first, step = starts, windows[size.bit_length() - 1].astype(np.int64), size >> 1
        width = size

        def pairs(at: np.ndarray, length: int) -> np.ndarray:
            return first[at] * len(marked) + first[at + length - width]

        while step:
            i, j = x[x + size + step <= a_to], y[y + size + step <= b_to + at_b]
            p, q = pairs(i, size + step), pairs(j, size + step)
            both = np.isin(p, q)
            if both.any():
                x, y, size = i[both], j[np.isin(q, p)], size + step
            step >>= 1
        return int(x[0]), int(y[pairs(y, size) == pairs(x[:1], size)][0]) - at_b, size

    total, waiting = 0, [(0, len(a), 0, len(b))]
    while waiting:
        a_from, a_to, b_from, b_to = waiting.pop()
        if (a_to - a_from) * (b_to - b_from) <= SMALL:
            total += matched_length(a[a_from:a_to], b[b_from:b_to])
            continue
        i, j, size = longest(a_from, a_to, b_from, b_to)
        if size:
            total += size
            waiting += [(a_from, i, b_from, j), (i + size, a_to, j + size, b_to)]
    return total


def ratio_reaching(a: str, b: str, threshold: float) -> float | None:
    """difflib's Ratcliff/Obershelp ratio of ``a`` and ``b`` when it reaches ``threshold``, else
    None.  The characters difflib matches form a common subsequence, so 2 LCS / (len_a + len_b)
    bounds the ratio from above; pairs below the bound skip the far slower matcher."""
    total = len(a) + len(b)
    if total == 0 or 2.0 * lcs_length(a, b) / total < threshold:
        return None
    ratio = 2.0 * matched_length(a, b) / total
    return ratio if ratio >= threshold else None


CHARS, BIGRAMS = 64, 512  # counters per text for its characters and for its pairs of them


def gram_counts(text: str) -> np.ndarray:
    """How often the characters and the character pairs of a text fall on each counter.  The overlap of
    two texts' counters is at least the number of characters and pairs that they share."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    pairs = (codes[1:] * np.uint32(0x9E3779B1) + codes[:-1]) * np.uint32(0x85EBCA6B) >> np.uint32(23)
    return np.concatenate([np.bincount(codes % CHARS, minlength=CHARS), np.bincount(pairs, minlength=BIGRAMS)]).astype(np.int32)


def similar_texts(texts: list[str], slices: list[int], threshold: float) -> list[tuple[int, int, float]]:
    """``(i, j, ratio)`` of the pairs of ``texts`` that reach ``threshold``, compared across the two
    ``slices`` if there are two.

    Four upper bounds of the ratio, each dearer than the one before, are tried on all that is left: by
    length, by shared characters, by shared character pairs, and by the longest common subsequence.
    A matching block of size s holds s - 1 shared pairs, and consecutive blocks are parted by at least
    one unmatched character.  So M matched characters in k blocks have k <= 1 + len_a + len_b - 2 M,
    and M <= (shared pairs + 1 + len_a + len_b) / 3."""
    counts, lengths, of = np.array([gram_counts(t) for t in texts]), np.array([len(t) for t in texts]), np.array(slices)
    apart, found = len(set(slices)) > 1, []
    for i in range(len(texts) - 1):
        j = np.arange(i + 1, len(texts))
        total = lengths[i] + lengths[j]
        near = 2 * np.minimum(lengths[i], lengths[j]) >= threshold * total
        if apart:
            near &= of[i] != of[j]
        for columns, bound in ((slice(0, CHARS), lambda shared, n: 2 * shared), (slice(CHARS, None), lambda shared, n: 2 * (shared + 1 + n) / 3)):
            j, total = j[near], total[near]
            shared = np.minimum(counts[i, columns], counts[j, columns]).sum(axis=1)
            near = bound(shared, total) >= threshold * total - 1e-9
        found += [(i, int(k), ratio) for k in j[near] if (ratio := ratio_reaching(texts[i], texts[k], threshold)) is not None]
    return found


PAIR_COLUMNS = ["id_a", "id_b", "reviewer_a", "reviewer_b", "rating_a", "rating_b", "label_a", "label_b",
                "preview_a", "preview_b", "similarity", "same_reviewer"]


def near_duplicate_pairs(reviews: DataFrame, threshold: float = 0.85, width: int = 40,
                         partitions: int | None = None, block_rows: int = 256) -> DataFrame:
    """Pairs of distinct, similar texts that share a fingerprint, scored by sequence similarity.

    Each distinct normalised text is scored once, represented by its lowest review_id (copies
    are exact duplicates and are reported there, with ``copies_a`` / ``copies_b`` counting them).

    The texts of a fingerprint are cut into slices of about ``block_rows``, and every two slices, or a
    slice alone, make a cell that one task compares.  So a frequent fingerprint is spread over many
    tasks, each of which holds two slices at most.
    """
    norm = normalise_text("review_text")
    rows = reviews.select("review_id", "reviewer_name", "rating", "label", "review_text", norm.alias("_norm")) \
        .filter(F.col("_norm") != "")
    texts = rows.groupBy("_norm").agg(F.min("review_id").alias("_rep"), F.count(F.lit(1)).alias("_copies")) \
        .withColumn("_fp", F.substring("_norm", 1, width))
    # A text that shares its fingerprint with no other text has no partner.
    sizes = texts.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(
        "_fp", F.ceil(F.col("_n") / F.lit(float(block_rows))).cast("int").alias("_slices"))
    cut = texts.join(sizes, "_fp").withColumn("_slice", F.pmod(F.xxhash64("_rep"), F.col("_slices")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    cells = cut.select("_fp", "_rep", "_copies", "_norm", "_slice", other.alias("_other")).select(
        F.xxhash64("_fp", F.least("_slice", "_other"), F.greatest("_slice", "_other")).alias("_cell"),
        (F.col("_slice") != F.col("_other")).alias("_apart"), "_fp", "_rep", "_copies", "_norm", "_slice")

    def compared(batches):
        cell, held = None, []

        def pairs():
            # Only cells whose hashes collide hold more than one fingerprint.
            for fp in {row[0] for row in held}:
                own = sorted(row for row in held if row[0] == fp)  # by id: the ratio depends on the texts' order
                found = similar_texts([row[3] for row in own], [row[4] for row in own], threshold) if len(own) > 1 else []
                if found:
                    pair = [(own[i], own[j], ratio) for i, j, ratio in found]
                    yield pa.RecordBatch.from_pydict({
                        "_rep_a": [x[1] for x, _, _ in pair], "_rep_b": [y[1] for _, y, _ in pair],
                        "_copies_a": [x[2] for x, _, _ in pair], "_copies_b": [y[2] for _, y, _ in pair], "_sim": [r for _, _, r in pair]})

        for batch in batches:
            for key, *row in zip(*(batch[c].to_pylist() for c in ("_cell", "_apart", "_fp", "_rep", "_copies", "_norm", "_slice"))):
                if (key, row[0]) != cell:
                    yield from pairs()
                    cell, held = (key, row[0]), []
                held.append(row[1:])
        yield from pairs()

    # Pair costs are very uneven, so there are several small tasks per core for the scheduler to balance.
    n = partitions or 4 * int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = cells.repartition(n, "_cell").sortWithinPartitions("_cell", "_apart").mapInArrow(
        compared, "_rep_a long, _rep_b long, _copies_a long, _copies_b long, _sim double")
    info = rows.select("review_id", "reviewer_name", "rating", "label", "review_text")
    ia = info.select(*[F.col(c).alias(f"{c}_ia") for c in info.columns])
    ib = info.select(*[F.col(c).alias(f"{c}_ib") for c in info.columns])
    df = scored.join(ia, F.col("_rep_a") == F.col("review_id_ia")).join(ib, F.col("_rep_b") == F.col("review_id_ib"))
    return df.select(
        F.col("_rep_a").alias("id_a"), F.col("_rep_b").alias("id_b"),
        F.col("reviewer_name_ia").alias("reviewer_a"), F.col("reviewer_name_ib").alias("reviewer_b"),
        F.col("rating_ia").alias("rating_a"), F.col("rating_ib").alias("rating_b"),
        F.col("label_ia").alias("label_a"), F.col("label_ib").alias("label_b"),
        preview("review_text_ia", 80).alias("preview_a"), preview("review_text_ib", 80).alias("preview_b"),
        round_even("_sim", 4).alias("similarity"),
        F.coalesce(F.col("reviewer_name_ia") == F.col("reviewer_name_ib"), F.lit(False)).alias("same_reviewer"),
        F.col("_copies_a").cast("bigint").alias("copies_a"), F.col("_copies_b").cast("bigint").alias("copies_b"),
    )


def same_day_pairs(reviews: DataFrame, cell_rows: int = 4000) -> DataFrame:
    """Every unordered pair of reviews by the same reviewer on the same day (lower id first).

    The output is quadratic in a reviewer's reviews per day by definition (k(k-1)/2 pairs).  A name and
    day with over ``cell_rows`` reviews is split into cells of a grid: one side is dealt to the rows and
    the other to the columns, so that each pair meets in exactly one cell.  A cell has about ``cell_rows``
    reviews a side however many there are in all, so its memory and time stay bounded and the pairs of a
    busy day are spread over many tasks.
    """
    base = reviews.filter(F.col("reviewer_name").isNotNull() & F.col("review_date").isNotNull()).select(
        "review_id", "reviewer_name", "review_date", "rating", "label", preview("review_text", 80).alias("preview"))
    key = ["reviewer_name", "review_date"]
    sizes = reviews.select(*key).dropna().groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.filter(F.col("_n") > cell_rows).select(*key, F.ceil(F.col("_n") / cell_rows).cast("int").alias("_cells"))
    dealt = base.join(F.broadcast(large), key, "left").withColumn("_cells", F.coalesce("_cells", F.lit(1)))
    own, every = F.pmod(F.xxhash64("review_id"), F.col("_cells")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("_cells") - 1))

    named = lambda tag: [F.col(c).alias(c if c in key else f"{c}_{tag}") for c in base.columns]
    a = dealt.select(*named("a"), own.alias("_row"), every.alias("_column"))
    b = dealt.select(*named("b"), every.alias("_row"), own.alias("_column"))
    df = a.join(b, [*key, "_row", "_column"]).filter(F.col("review_id_a") < F.col("review_id_b"))
    return df.select(
        F.col("review_id_a").alias("id_a"), F.col("review_id_b").alias("id_b"), "reviewer_name", "review_date",
        "rating_a", "rating_b", "label_a", "label_b", "preview_a", "preview_b",
        F.lit(None).cast("double").alias("similarity"), F.lit(True).alias("same_reviewer"),
    )


def _duplicate_pairs(reviews: DataFrame, near: DataFrame) -> DataFrame:
    near = near.withColumn("method", F.lit("Fuzzy Match"))
    same = same_day_pairs(reviews).withColumn("reviewer_a", F.col("reviewer_name")) \
        .withColumn("reviewer_b", F.col("reviewer_name")).withColumn("method", F.lit("Same Reviewer Same Day")) \
        .withColumn("copies_a", F.lit(1).cast("bigint")).withColumn("copies_b", F.lit(1).cast("bigint")) \
        .select(*near.columns)
    return near.unionByName(same)


def duplicate_figures(reviews: DataFrame, threshold: float = 0.85, pairs: DataFrame | None = None) -> DataFrame:
    """Per detection method: findings (reviews for exact copies, pairs of reviews otherwise), maximum
    and mean similarity.  A pair of texts counts once for each pair of reviews that carry them.
    Without findings a method has 0 and null similarities.

    Pairs are counted as they are found: none are stored, and those of a day carry no texts."""
    pairs = _duplicate_pairs(reviews, near_duplicate_pairs(reviews, threshold)) if pairs is None else pairs
    methods = reviews.sparkSession.createDataFrame(
        [("Exact Match",), ("Fuzzy Match",), ("Same Reviewer Same Day",)], "method string")
    exact = exact_duplicates(reviews).select(F.lit("Exact Match").alias("method"), F.lit(1).cast("bigint").alias("_w"), "similarity")
    per = pairs.select("method", (F.col("copies_a") * F.col("copies_b")).alias("_w"), "similarity").unionByName(exact)
    scored = F.when(F.col("similarity").isNotNull(), F.col("_w"))
    per = per.groupBy("method").agg(
        F.sum("_w").alias("_n"), F.max("similarity").alias("max_similarity"),
        (F.sum(F.col("similarity") * F.col("_w")) / F.sum(scored)).alias("mean_similarity"))
    return methods.join(F.broadcast(per), "method", "left").select(
        "method", F.coalesce("_n", F.lit(0)).cast("bigint").alias("findings"), "max_similarity", "mean_similarity")


def duplicate_report(reviews: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Near-duplicate and same-day pairs in one table (no de-duplication between methods), each
    row carrying its method's figures from ``duplicate_figures``.  A near-duplicate row stands for
    all ``copies_a`` x ``copies_b`` pairs of reviews with its two texts."""
    work_dir(reviews.sparkSession)
    # Only near duplicates are dear to find again; pairs of a day are many and go straight to the result.
    pairs = _duplicate_pairs(reviews, near_duplicate_pairs(reviews, threshold).checkpoint())
    figures = duplicate_figures(reviews, threshold, pairs).select("method", *[
        F.col(c).alias(f"method_{c}") for c in ("findings", "max_similarity", "mean_similarity")])
    return pairs.join(F.broadcast(figures), "method", "left")
