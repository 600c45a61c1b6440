"""Summaries per month, year, treatment, account and detection method on small tables."""

import datetime as dt
import difflib
import random

import pytest

from molarwatch.operators import abuse, moderation, retention, trends
from molarwatch.plans import reports

REVIEW = ("review_id long, reviewer_name string, rating int, review_date date, review_text string, label string")


def reviews_of(spark, rows):
    return spark.createDataFrame(rows, REVIEW)


def test_monthly_volume_keeps_labels_as_stored(spark):
    day = dt.date(2025, 3, 4)
    rows = [(1, "a", 5, day, "x", "Staff"), (2, "b", None, day, "x", "Staff"), (3, "c", 2, day, "x", None),
            (4, "d", 1, None, "x", "Staff"), (5, "e", 9, dt.date(2030, 1, 1), "x", "staff ")]
    got = {tuple(r) for r in trends.period_volume(reviews_of(spark, rows), "month", by_label=True).collect()}
    assert got == {("2025-03", "Staff", 2, 5.0), ("2025-03", None, 1, 2.0), ("2030-01", "staff ", 1, 9.0)}


def test_visits_by_year_up_to_a_year(spark):
    visits = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 5, 1),), (dt.date(2025, 1, 1),)], "visit_date date")
    assert {tuple(r) for r in retention.visits_by_year(visits).collect()} == {(2023, 2), (2025, 1)}
    assert {tuple(r) for r in retention.visits_by_year(visits, 2024).collect()} == {(2023, 2)}


def test_mean_visits_keep_the_unknown_treatment(spark):
    patients = spark.createDataFrame([("Filling", 1), ("Filling", 2), (None, 5)], "primary_treatment string, total_visits int")
    assert {tuple(r) for r in retention.mean_visits_by_treatment(patients).collect()} == {
        ("Filling", 2, 1.5, 1.5), (None, 1, 5.0, 5.0)}


def test_account_actions_list_every_action(spark):
    accounts = spark.createDataFrame([("None",), ("None",), ("Warning",)], "action string")
    assert {tuple(r) for r in abuse.account_actions(accounts).collect()} == {
        ("None", 2), ("Warning", 1), ("Restricted", 0), ("Suspended", 0)}


def test_appeal_audit_sample_is_exact_and_repeatable(spark):
    status = spark.createDataFrame([(f"CASE_{i}", i, "High", "Upheld", "Appealed" if i < 30 else "Not Appealed") for i in range(50)],
                                   "case_id string, review_id long, severity string, outcome string, status string")
    reviews = reviews_of(spark, [(i, "a", None, None, None, None) for i in range(50)])
    draw = lambda seed: {r.review_id for r in moderation.appeal_audit_sample(status, reviews, 0.15, seed).collect()}
    first = draw(42)
    assert len(first) == 4  # 4.5 rounds to even
    assert max(first) < 30 and first == draw(42) and first != draw(7)


@pytest.mark.parametrize("size", [200, 600, 5000])
def test_long_texts_that_differ_in_few_words_are_near_duplicates(spark, size):
    rng = random.Random(size)
    words = [rng.choice("the dentist was late again and nobody told us why it hurt".split()) for _ in range(size // 4)]
    other = list(words)
    for k in (len(words) // 2, len(words) - 1):
        other[k] = "elsewhere"
    a, b = " ".join(words), " ".join(other)
    rows = [(1, "x", 1, None, a, "Staff"), (2, "y", 1, None, b, "Staff"), (3, "z", 1, None, b, "Staff")]
    reviews = reviews_of(spark, rows)
    ratio = round(difflib.SequenceMatcher(None, a, b, autojunk=False).ratio(), 4)
    pair = abuse.near_duplicate_pairs(reviews).collect()
    assert [(p.id_a, p.id_b, p.similarity, p.copies_a, p.copies_b) for p in pair] == [(1, 2, ratio, 1, 2)]
    figures = {r.method: tuple(r)[1:] for r in abuse.duplicate_figures(reviews).collect()}
    assert figures == {"Exact Match": (2, 1.0, 1.0), "Fuzzy Match": (2, ratio, ratio), "Same Reviewer Same Day": (0, None, None)}


def test_emerging_months_follow_the_rounded_ratio(spark):
    counts = {"2025-01": 200, "2025-02": 201, "2025-03": 300}  # 300 / 200.5 = 1.496, shown as 1.5
    rows, key = [], 0
    for month, n in counts.items():
        for _ in range(n):
            key += 1
            rows.append((key, "a", 1 + key % 3, dt.date.fromisoformat(month + "-01"), "x", "Staff"))
    got = {r.month: r for r in trends.emerging_monthly(reviews_of(spark, rows)).collect()}
    assert (got["2025-03"].ratio, got["2025-03"].status) == (1.5, "ELEVATED RISK")
    assert got["2025-01"].status == "NEW CATEGORY" and got["2025-01"].mean_rating == pytest.approx(sum(1 + k % 3 for k in range(1, 201)) / 200)


def test_named_output_is_replaced_on_a_rerun(spark, small_dir, tmp_path):
    out = str(tmp_path / "visits")
    first = reports.load_visits(spark, small_dir, out).count()
    reports.load_visits(spark, small_dir, out)
    assert spark.read.parquet(out).count() == first


WITHOUT_TEXT = ["moderation_queue", "category_risk", "policy_backtest", "review_slice", "ops_capacity", "burst_summary",
                "repeat_reviewers", "suspicious_reviewers", "account_risk", "emerging_monthly", "volume_trend", "overview_kpis",
                "label_rating_chi_square", "label_agreement", "threshold_metrics"]


@pytest.mark.parametrize("name", WITHOUT_TEXT)
def test_reports_on_facts_never_read_the_text(spark, small_dir, name):
    plan = getattr(reports, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Aggregate" in line]
    assert not any("review_text" in line for line in scans)
