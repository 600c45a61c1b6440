"""Copy-paste campaigns against a plain search, and the nightly run."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from molarwatch.operators.campaigns import copy_campaigns
from molarwatch.plans import reports
from molarwatch.plans.nightly import nightly_reports
from molarwatch.sources.tables import MissingColumnsError, load_visits, marked_loaded

SPAN = dt.timedelta(hours=48)
POSTS = "submission_id bigint, event_time timestamp, reviewer_name string, normalised string"


def plain_campaigns(posts):
    """Tries every span that starts at a post."""
    found = {}
    for i, at, _, text in posts:
        same = [p for p in posts if p[3] == text and text]
        names = lambda a, b: {p[2] for p in same if a <= p[1] <= b and p[2] and p[2].strip()}
        if any(s <= at <= s + SPAN and len(names(s, s + SPAN)) >= 3 for _, s, _, _ in same):
            found[i] = len(names(at - SPAN, at + SPAN))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_campaigns_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    day = dt.datetime(2025, 7, 1)
    # Whole hours, so that posts are often exactly 48 hours apart or at the same time.
    posts = [(i, day + dt.timedelta(hours=rng.randrange(1500)), rng.choice(["ann", "Ann", "bob", "cat", "dan", None, " "]),
              rng.choice(["good", "good", "bad", "odd", ""])) for i in range(260)]
    posts += [(900 + i, day + dt.timedelta(hours=24 * i), name, "edge") for i, name in enumerate(["x", "y", "z"])]
    posts += [(910 + i, day + dt.timedelta(hours=24 * i, microseconds=i // 2), name, "late") for i, name in enumerate(["x", "y", "z"])]
    posts += [(920 + i, day, "x", "alone") for i in range(5)]
    got = {r.submission_id: r.accounts for r in copy_campaigns(spark.createDataFrame(posts, POSTS)).collect()}
    want = plain_campaigns(posts)
    assert got == want and {900, 901, 902} <= set(want) and not {910, 911, 912, 920} & set(want)


def test_no_posts_no_campaigns(spark):
    assert copy_campaigns(spark.createDataFrame([], POSTS)).collect() == []


def test_campaigns_of_a_stream_survive_a_restart(spark, small_dir):
    first = sorted(map(tuple, reports.stream_copy_campaigns(spark, small_dir).collect()))
    assert first == sorted(map(tuple, reports.stream_copy_campaigns(spark, small_dir).collect()))
    seen = spark.read.parquet(f"{small_dir}/incoming_reviews.parquet")
    posts = reports.D.text_fingerprints(seen.distinct().withColumnRenamed("submission_id", "review_id")).select("review_id", "normalised")
    rows = seen.distinct().join(posts, seen.submission_id == posts.review_id).select("submission_id", "event_time", "reviewer_name", "normalised")
    assert {r[0]: r[4] for r in first} == plain_campaigns([tuple(r) for r in rows.collect()])


def test_nightly_run_lists_every_report_with_its_rows(spark, small_dir):
    listed = {r.report: r.rows for r in nightly_reports(spark, small_dir).collect()}
    assert len(listed) == 33
    for name in ("case_queue", "moderation_queue", "appeal_status", "exact_duplicates", "suspicion_summary", "high_risk_patients"):
        assert listed[name] == getattr(reports, name)(spark, small_dir).count(), name
    figures = {r.method: r.findings for r in reports.duplicate_figures(spark, small_dir).collect()}
    assert listed["duplicate_report"] == figures["Fuzzy Match"] + figures["Same Reviewer Same Day"]


def test_nightly_run_fails_first_when_a_column_is_missing(spark, small_dir, tmp_path):
    for name in ("reviews", "patients", "visits", "appeals"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table.drop("visit_date") if name == "visits" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(MissingColumnsError, match="visit_date"):
        nightly_reports(spark, str(tmp_path))


def test_a_loaded_table_is_not_searched_for_repeats_again(spark, tmp_path):
    day = dt.date(2025, 7, 1)
    raw = spark.createDataFrame([(1, 7, day, " Filling ", 1, "Completed")] * 2 + [(2, 7, day, "Crown", 2, None)],
                                "visit_id bigint, patient_id bigint, visit_date date, treatment_type string, visit_number int, treatment_status string")
    loaded = load_visits(raw)
    marked_loaded(loaded, "visits").write.parquet(str(tmp_path / "visits"))
    again = load_visits(spark.read.parquet(str(tmp_path / "visits")))
    assert "Aggregate" not in again._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.visit_id for r in again.collect()) == sorted(r.visit_id for r in loaded.collect()) == [1, 2]
