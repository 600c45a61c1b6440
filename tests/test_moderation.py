"""Severity, scoring and queue numbering on small hand-built reviews, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from molarwatch.operators import moderation as M

AS_OF = dt.date(2026, 1, 1)
SCHEMA = "review_id bigint, reviewer_name string, rating int, review_date date, review_text string, label string"


def _reviews(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def reviews(spark):
    d = dt.date
    return _reviews(spark, [
        (1, "ann", 1, d(2025, 12, 20), "Root canal hurt for weeks", "Treatment"),
        (2, "ann", 2, d(2024, 1, 5), "Crown fell off", "Treatment"),
        (3, "bob", 3, d(2025, 11, 1), "Filling was fine but painful", "Treatment"),
        (4, "bob", 5, d(2025, 10, 3), "Lovely staff", "Positive"),
        (5, None, None, d(2025, 12, 1), "no rating given", "Communication"),
        (6, "cy", 4, None, "Receptionist was rude", "Staff"),
        (7, "cy", 2, d(2026, 3, 1), "Waited two hours", "Waiting Time"),
        (8, "dee", 2, d(2023, 5, 5), "Just okay", "Neutral"),
        (9, "eve", 1, d(2025, 12, 31), "Too expensive", "Billing"),
        (10, "eve", 2, d(2025, 10, 3), "Bad", "treatment"),
    ])


def test_severity_rules(reviews):
    got = {r.review_id: (r.risk_level, r.severity, r.priority)
           for r in M.classify_severity(reviews).collect()}
    assert got[1] == ("High Risk", "Critical", "P1")
    assert got[3] == ("High Risk", "High", "P2")
    assert got[4] == ("Safe", "Safe", "P5")
    # A null rating gives Medium for a complaint.
    assert got[5] == ("Needs Review", "Medium", "P3")
    assert got[7] == ("Needs Review", "High", "P2")
    assert got[8] == ("Safe", "Low", "P4")
    # Unknown and miscased labels have no risk level and are Medium.
    assert got[9] == (None, "Medium", "P3")
    assert got[10] == (None, "Medium", "P3")


def test_risk_score_formula(reviews):
    got = {r.review_id: r.risk_score for r in M.risk_score(reviews, AS_OF).collect()}
    # ann: two reviews, mean 1.5 -> repeat low rater; review 1 is recent.
    assert got[1] == pytest.approx(5 * 5 * 1.5 * 1.2)
    assert got[2] == pytest.approx(5 * 4 * 1.2)
    # bob: mean 4, no repeat bonus; 61 days old -> recent.
    assert got[3] == pytest.approx(5 * 3 * 1.5)
    assert got[4] == 0.0
    assert got[5] is None
    # A missing date is not recent; a future date is.
    assert got[6] == pytest.approx(3 * 2)
    assert got[7] == pytest.approx(2 * 4 * 1.5)
    assert got[9] == 0.0


def test_half_even_rounding(spark):
    from molarwatch.functions.numeric import round_even, round_up
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-2.5,)], "x double")
    rows = df.select(round_even("x", 2).alias("e"), round_up("x", 0).alias("u")).collect()
    assert [r.e for r in rows][:2] == [0.12, 0.14]
    assert [r.u for r in rows][2:] == [3.0, -3.0]


def _brute_queue(reviews):
    rows = M.risk_score(reviews, AS_OF).collect()
    order = {"Critical": 1, "High": 2, "Medium": 3, "Low": 4, "Safe": 5}

    def key(r):
        return (order[r.severity], r.rating is None, r.rating or 0,
                r.risk_score is None, -(r.risk_score or 0.0), r.review_id)
    return [r.review_id for r in sorted(rows, key=key)]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_queue_positions_match_a_sort(reviews, partitions):
    queue = M.moderation_queue(reviews, AS_OF, partitions=partitions).collect()
    by_pos = sorted(queue, key=lambda r: r.queue_position)
    assert [r.queue_position for r in by_pos] == list(range(1, len(queue) + 1))
    assert [r.review_id for r in by_pos] == _brute_queue(reviews)
    assert by_pos[0].case_id == "CASE_0001"


def test_case_ids_widen_past_four_digits(spark):
    assert spark.range(1).select(F.format_string("CASE_%04d", F.lit(12345)).alias("c")).first().c == "CASE_12345"


def test_case_queue_keeps_full_queue_positions(reviews):
    queue = M.moderation_queue(reviews, AS_OF, partitions=4)
    cases = M.case_queue(queue).collect()
    others = queue.filter(~F.col("severity").isin("Critical", "High")).collect()
    assert {r.severity for r in cases} <= {"Critical", "High"}
    assert max(r.queue_position for r in cases) < min(r.queue_position for r in others)
    assert set(M.moderation_queue(reviews, AS_OF, partitions=3, urgent_only=True).collect()) == set(cases)


def test_moderation_metrics_counts(reviews):
    m = M.moderation_metrics(M.risk_score(reviews, AS_OF)).first().asDict()
    assert m["total"] == 10
    assert m["critical"] == 2


def test_score_incoming_rejects_bad_rows(spark, reviews):
    incoming = spark.createDataFrame([
        (1, dt.datetime(2025, 12, 1, 10), dt.datetime(2025, 12, 1, 10, 5), "ann", 1, "2025-12-01", "Treatment", "Awful pain"),
        (2, dt.datetime(2025, 12, 1, 11), dt.datetime(2025, 12, 1, 11, 1), "  ", 3, "2025-12-01", "Staff", "ok"),
        (3, dt.datetime(2025, 12, 1, 12), dt.datetime(2025, 12, 1, 12, 1), "zed", 9, "2025-12-01", "Staff", "ok"),
        (4, dt.datetime(2025, 12, 1, 13), dt.datetime(2025, 12, 1, 13, 1), "zed", 2, "2025-13-45", "Staff", "ok"),
        (5, dt.datetime(2025, 12, 1, 14), dt.datetime(2025, 12, 1, 14, 1), "zed", 2, "2025-12-01", "Billing", "ok"),
        (6, dt.datetime(2025, 12, 1, 15), dt.datetime(2025, 12, 1, 15, 1), "zed", 2, "2025-12-01", "Staff", ""),
    ], "submission_id bigint, event_time timestamp, received_at timestamp, reviewer_name string, rating int, "
       "review_date string, label string, review_text string")
    out = {r.submission_id: r.asDict() for r in M.score_incoming(incoming, reviews, AS_OF).collect()}
    assert out[1]["reject_reason"] is None
    # The stored history (ann: mean 1.5 over two reviews) gives the repeat bonus.
    assert out[1]["risk_score"] == pytest.approx(5 * 5 * 1.5 * 1.2)
    assert all(out[i]["reject_reason"] is not None for i in (2, 3, 4, 5, 6))
