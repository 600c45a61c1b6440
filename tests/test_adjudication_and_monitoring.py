"""Final labels from several annotators, monthly model monitoring, triage and reconciliation of patients."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from molarwatch.operators import moderation as M
from molarwatch.operators import retention as B
from molarwatch.operators import stats as S
from molarwatch.operators.adjudication import adjudicated_labels
from molarwatch.plans import reports
from molarwatch.policy import DEFAULT_POLICY

LABELS = sorted(DEFAULT_POLICY.labels)


def settled(votes: dict[int, dict[str, str]], rounds: int = 20) -> dict[int, dict[str, float]]:
    """Each review's label probabilities, review by review and vote by vote."""
    p = {i: {t: sum(v == t for v in own.values()) / len(own) for t in LABELS} for i, own in votes.items()}
    for _ in range(rounds):
        prior = {t: sum(p[i][t] for i in votes) / len(votes) for t in LABELS}

        def chance(r, t, v):
            voted = [i for i in votes if r in votes[i]]
            return (1 + sum(p[i][t] for i in voted if votes[i][r] == v)) / (7 + sum(p[i][t] for i in voted))

        raters = {r for own in votes.values() for r in own}
        c = {(r, t, v): chance(r, t, v) for r in raters for t in LABELS for v in LABELS}
        raw = {i: {t: prior[t] * math.prod(c[r, t, v] for r, v in own.items()) for t in LABELS} for i, own in votes.items()}
        p = {i: {t: x / sum(q.values()) for t, x in q.items()} for i, q in raw.items()}
    return p


def test_adjudicated_labels_equal_a_plain_calculation(spark):
    rng = random.Random(5)
    truth = {i: rng.choice(LABELS[:4]) for i in range(60)}
    said = lambda i, right: truth[i] if rng.random() < right else rng.choice(LABELS)
    own = {i: said(i, 0.9) for i in truth} | {3: None, 4: "staff", 5: None}
    second = {i: said(i, 0.7) for i in range(0, 60, 2)} | {6: "", 8: None, 10: "Billing"}
    prompts = [(i, t, said(i, q), i % 11 == 0) for i in range(0, 50, 3) for t, q in (("v1", 0.8), ("v2", 0.3))]
    got = adjudicated_labels(
        spark.createDataFrame(list(own.items()), "review_id bigint, label string"),
        spark.createDataFrame([(i, v and f" {v}\t") for i, v in second.items()] + [(999, "Staff")], "review_id bigint, second_label string"),
        spark.createDataFrame(prompts + [(999, "v1", "Staff", False)], "review_id bigint, template string, prediction string, invalid boolean"))
    votes = {i: {} for i in own}
    for i, v in own.items():
        votes[i]["original"] = v
    for i, v in second.items():
        votes[i]["second"] = v
    for i, t, v, invalid in prompts:
        votes[i][t] = None if invalid else v
    votes = {i: {r: v for r, v in mine.items() if v in LABELS} for i, mine in votes.items()}
    votes = {i: mine for i, mine in votes.items() if len(mine) >= 2}
    want = settled(votes)
    rows = {r.review_id: r for r in got.collect()}
    assert set(rows) == set(votes) and 999 not in rows
    for i, r in rows.items():
        top = max(want[i].values())
        assert r.label == min(t for t, x in want[i].items() if x >= top - 1e-9)
        assert r.probability == pytest.approx(want[i][r.label], abs=1e-9)
        assert (r.votes, r.agreed) == (len(votes[i]), len(set(votes[i].values())) == 1)


def test_no_votes_give_no_labels(spark):
    none = adjudicated_labels(
        spark.createDataFrame([(1, "Staff")], "review_id bigint, label string"),
        spark.createDataFrame([], "review_id bigint, second_label string"),
        spark.createDataFrame([], "review_id bigint, template string, prediction string, invalid boolean"))
    assert none.collect() == []


def test_a_model_below_its_own_record_raises_an_alert(spark):
    day = lambda month: dt.date(2025, month, 9)
    rows = [("a", day(1), "Staff", i < 90) for i in range(100)]                                  # 90 %
    rows += [("a", day(2), "Staff" if i < 50 else "Pricing", i < 85) for i in range(100)]         # 85 %, may be chance
    rows += [("a", day(4), "Pricing", i < 40) for i in range(100)] + [("a", None, "Staff", False)]  # 40 %
    rows += [("b", day(4), "Neutral", False)]
    got = {(r.model, r.month): r[2:] for r in S.model_monitoring(
        spark.createDataFrame(rows, "model string, review_date date, label string, correct boolean")).collect()}
    assert got[("a", "2025-01")] == (100, 0.9, None, None, False)
    assert got[("a", "2025-02")] == (100, 0.85, 0.9, pytest.approx(0.5), False)
    assert got[("a", "2025-04")] == (100, 0.4, 0.875, pytest.approx(0.75), True)
    assert got[("b", "2025-04")] == (1, 0.0, None, None, False)
    assert len(got) == 4


def test_triage_reads_topics_from_texts_not_from_submissions(spark, small_dir):
    found = reports.auto_triage(spark, small_dir)
    assert found.columns == ["submission_id", "reject_reason", "label", "severity", "priority", "human_review"]
    incoming = spark.read.parquet(f"{small_dir}/incoming_reviews.parquet")
    rows = {r.submission_id: r for r in found.collect()}
    given = {r.submission_id: r for r in incoming.collect()}
    assert set(rows) == set(given) and found.count() == len(rows)
    known = [i for i, r in rows.items() if r.reject_reason is None and given[i].label in LABELS]
    assert sum(rows[i].label == given[i].label for i in known) >= 0.75 * len(known)
    assert all(r[2:] == (None,) * 4 for r in rows.values() if r.reject_reason)
    assert all(r.label in LABELS and r.human_review == (r.label in ("Communication", "Staff", "Neutral"))
               for r in rows.values() if not r.reject_reason)

    class Always:  # a classifier that finds the same topic everywhere
        def predict(self, df):
            return df.withColumn("prediction", F.lit("Treatment"))

    subs = [(1, "ann", 2, "2025-03-01", "odd topic", "bad"), (2, "ann", 5, "2025-03-01", None, "fine"), (3, "ann", 5, "soon", "Staff", "fine")]
    made = M.triage_submissions(spark.createDataFrame(
        subs + subs[:1], "submission_id bigint, reviewer_name string, rating int, review_date string, label string, review_text string"), Always())
    assert {tuple(r) for r in made.collect()} == {
        (1, None, "Treatment", "Critical", "P1", False), (2, None, "Treatment", "Medium", "P3", False), (3, "date", None, None, None, None)}
    assert made.count() == 3


def test_stored_visit_figures_are_compared_with_recorded_visits(spark):
    a, b = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    patients = [(1, 2, a, b, "Yes"), (2, 3, a, b, "Yes"), (3, 1, a, a, None), (4, 0, a, b, "No"), (5, 1, b, a, "Yes")]
    visits = [(1, a), (1, b), (2, a), (2, b), (3, a), (5, a), (9, b)]
    got = B.patient_reconciliation(
        spark.createDataFrame(patients, "patient_id bigint, total_visits int, first_visit_date date, last_visit_date date, returned_patient string"),
        spark.createDataFrame(visits, "patient_id bigint, visit_date date"))
    assert {r[0]: r[1:] for r in got.collect()} == {
        2: (2, a, b, False, True, False, False, False), 3: (1, a, a, False, False, False, False, True),
        4: (0, None, None, False, False, True, True, False), 5: (1, a, a, False, False, True, False, True),
        9: (1, b, b, True, False, False, False, False)}
