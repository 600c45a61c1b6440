"""Routing of submissions, burst incidents, patient cohorts and calibrated labels on small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from molarwatch.operators import abuse as D
from molarwatch.operators import classify as G
from molarwatch.operators import moderation as M
from molarwatch.operators import retention as B
from molarwatch.plans import reports

REVIEWS = "review_id bigint, reviewer_name string, rating int, review_date date, review_text string, label string"
INCOMING = "submission_id bigint, reviewer_name string, rating int, review_date string, label string, review_text string"
DAY = dt.date(2025, 3, 1)


def test_routes_follow_the_account_and_rejections_come_first(spark):
    # ann: six reviews and a low mean (Suspended); bob: four, equal ratings (Restricted); cat: one (None)
    history = [(i, "ann", 1 + i % 2, DAY + dt.timedelta(i), "x", "Staff") for i in range(6)]
    history += [(10 + i, "bob", 4, DAY + dt.timedelta(i), "x", "Staff") for i in range(4)] + [(20, "cat", 5, DAY, "x", "Staff")]
    history += [(30, "dan", 3, DAY, "x", "Staff"), (31, "dan", 4, DAY, "x", "Staff"), (32, "dan", 5, DAY, "x", "Staff")]
    good = (4, "2025-03-02", "Staff", "fine")
    subs = [(1, "ann", *good), (2, "bob", *good), (3, "cat", *good), (4, "dan", *good), (5, "Ann", *good), (6, "ann ", *good),
            (7, "ann", 9, *good[1:]), (8, None, *good), (9, "new", 4, "2025-02-30", *good[2:])]
    accounts = D.account_risk(spark.createDataFrame(history, REVIEWS))
    assert {r.reviewer_name: r.action for r in accounts.collect()} == {
        "ann": "Suspended", "bob": "Restricted", "cat": "None", "dan": "Warning"}
    routed = D.route_submissions(spark.createDataFrame(subs + subs[:4], INCOMING), accounts).collect()
    assert {r.submission_id: (r.reject_reason, r.action, r.decision) for r in routed} == {
        1: (None, "Suspended", "Blocked"), 2: (None, "Restricted", "Manual Review"), 3: (None, "None", "Published"),
        4: (None, "Warning", "Published"), 5: (None, "None", "Published"), 6: (None, "None", "Published"),
        7: ("rating", "Suspended", "Rejected"), 8: ("name", "None", "Rejected"), 9: ("date", "None", "Rejected")}
    assert len(routed) == len(subs)


def test_joining_accounts_equals_a_plain_left_join(spark):
    names = ["Anonymous"] * 700 + [f"u{i % 90}" for i in range(300)] + [None] * 9
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id bigint, reviewer_name string")
    sizes = Counter(n for n in names if n and n != "u7")
    accounts = spark.createDataFrame([(n, k, f"a{k}") for n, k in sizes.items()], "reviewer_name string, reviews bigint, action string")
    got = {r.id: (r.reviews, r.action) for r in M.join_accounts(rows, accounts, "reviews", "id", share=20).collect()}
    assert got == {i: (sizes.get(n), f"a{sizes[n]}" if n in sizes else None) for i, n in enumerate(names)}


def test_submissions_are_written_apart_and_a_rerun_leaves_none_twice(spark, small_dir):
    for _ in range(2):
        routed = reports.submission_routing(spark, small_dir)
        files = routed.inputFiles()
        counts = {r.decision: r["count"] for r in routed.groupBy("decision").count().collect()}
    assert routed.count() == routed.select("submission_id").distinct().count() == sum(counts.values())
    assert {f.split("decision=")[1].split("/")[0].replace("%20", " ") for f in files} == set(counts)
    scored = reports.score_incoming(spark, small_dir).select("submission_id", "reject_reason")
    assert scored.exceptAll(routed.select("submission_id", "reject_reason")).isEmpty()


def test_incidents_count_what_was_posted_on_burst_days(spark):
    rows = [(i, f"p{i}", 4, DAY + dt.timedelta(i), f"words {i}", "Positive") for i in range(20)]
    burst = DAY + dt.timedelta(20)
    # a burst day: two rated-1 Treatment reviews by one suspended name, copied texts, a missing name
    rows += [(100 + i, "ann" if i < 7 else None if i == 7 else f"q{i}", 1, burst, "Same  text" if i < 3 else f"own {i}", "Treatment")
             for i in range(12)] + [(200, "late", 5, burst + dt.timedelta(1), "same text", "Positive")]
    reviews = spark.createDataFrame(rows, REVIEWS)
    (day,) = D.burst_incidents(reviews).collect()
    assert day.asDict() == {"day": burst, "reviews": 12, "baseline": 1.0, "complaint_pct": 100.0, "top_label": "Treatment",
                            "both_methods": True, "complaint_heavy": True, "accounts": 5, "restricted_accounts": 1, "copied": 3, "cases": 12}
    assert D.burst_incidents(reviews.limit(0)).count() == 0
    texts = reviews.select("review_id", "reviewer_name", "review_text")
    assert D.burst_incidents(reviews.drop("review_text"), texts=texts).collect() == [day]


def test_cohorts_cover_every_month_until_the_last_visit(spark):
    visits = [(1, dt.date(2024, 11, 30)), (1, dt.date(2024, 12, 1)), (1, dt.date(2024, 12, 20)), (1, dt.date(2025, 2, 1)),
              (2, dt.date(2024, 11, 2)), (3, dt.date(2025, 1, 15)), (3, dt.date(2025, 1, 15))]
    df = spark.createDataFrame(visits, "patient_id bigint, visit_date date")
    got = sorted(tuple(r) for r in B.retention_cohorts(df).collect())
    assert got == [("2024-11", 0, 2, 2, 100.0), ("2024-11", 1, 2, 1, 50.0), ("2024-11", 2, 2, 0, 0.0), ("2024-11", 3, 2, 1, 50.0),
                   ("2025-01", 0, 1, 1, 100.0), ("2025-01", 1, 1, 0, 0.0)]
    assert B.retention_cohorts(df.limit(0)).count() == 0


def test_confidence_is_calibrated_on_held_out_reviews(spark, small_dir):
    got = reports.calibrated_confidence(spark, small_dir).toPandas()
    assert not got.isna().any().any() and got.review_id.is_unique and got.confidence.between(0, 1).all()
    right = (got.label == got.prediction).to_numpy()
    assert right.mean() >= 0.75
    bins = np.minimum((got.confidence * 10).astype(int), 9)
    error = sum(abs(right[bins == b].mean() - got.confidence[bins == b].mean()) * (bins == b).mean() for b in set(bins))
    assert error <= 0.1


def test_vocabulary_counts_occurrences_and_documents(spark):
    train = spark.createDataFrame([(1, "crown crown crown pain"), (2, "pain bill"), (3, None), (4, "bill pain")], "review_id bigint, review_text string")
    model = G.fit_tfidf(train, max_terms=3)
    assert model.vocabulary == ["crown", "pain", "bill"]
    assert model.idf == pytest.approx([np.log(5 / (1 + n)) + 1 for n in (1, 3, 2)])
