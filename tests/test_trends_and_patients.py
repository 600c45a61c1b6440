"""Trends over time, patient reports and model comparisons on small tables counted by hand."""

import datetime as dt

from molarwatch.operators import classify, retention, trends


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def dated(spark, counts, step):
    """Reviews by label: ``counts[label]`` lists (number, rating) per period of ``step`` months."""
    rows = [(label, rating, dt.date(2024 + i * step // 12, i * step % 12 + 1, 15))
            for label, periods in counts.items() for i, (n, rating) in enumerate(periods) for _ in range(n)]
    return spark.createDataFrame(rows + [("rising", 1, None), (None, 1, dt.date(2024, 1, 1))], "label string, rating int, review_date date")


def test_volume_trend_at_its_edges(spark):
    reviews = dated(spark, {"rising": [(2, 3), (2, 3), (2, 3), (4, 3)], "edge": [(10, 3), (10, 3), (11, 3), (11, 3)],
                            "short": [(1, 3), (9, 3)], "falling": [(10, 3), (7, 3), (7, 3)]}, 3)
    assert rows_of(trends.volume_trend(reviews)) == {
        ("rising", 4, 50.0, "RISING"), ("edge", 4, 10.0, "INCREASING"), ("short", 2, None, "Insufficient Data"),
        ("falling", 3, -30.0, "DECLINING")}


def test_rating_slope_and_service_quality(spark):
    reviews = dated(spark, {"up": [(1, 1), (1, 2), (1, 3)], "down": [(2, 5), (1, 3), (1, 1)], "flat": [(1, 3)] * 3, "short": [(1, 1), (1, 5)]}, 3)
    assert rows_of(trends.rating_slope(reviews)) == {
        ("up", 3, 1.0, "Improving"), ("down", 3, -2.0, "Worsening"), ("flat", 3, 0.0, "Stable"), ("short", 2, None, "Insufficient Data")}
    down = trends.service_quality(reviews).filter("label = 'down'").first()
    # (5 - 3.5) x ln(1 + 4) x (1 + 25 %)
    assert (down.reviews, down.mean_rating, down.sd, down.one_star, down.five_star, down.one_star_pct, down.score, down.direction) == (
        4, 3.5, 1.91, 1, 2, 25.0, 3.02, "Worsening")


def test_first_and_last_months(spark):
    reviews = dated(spark, {"more": [(1, 3)] * 3 + [(2, 3)] * 3, "same": [(1, 3)] * 6, "new": [(1, 3)] * 5}, 1)
    assert rows_of(trends.first_last_trend(reviews)) == {("more", 6, 1.0, 2.0, "rising"), ("same", 6, 1.0, 1.0, "stable or declining")}


def test_treatment_trends_step_over_observed_months(spark):
    visits = spark.createDataFrame([("Filling", dt.date(2025, m, 1)) for m, n in ((1, 4), (2, 5), (4, 3)) for _ in range(n)],
                                   "treatment_type string, visit_date date")
    assert rows_of(retention.treatment_trends(visits)) == {
        ("Filling", "2025-01", 4, None, None, None, 4.0, 4, False, "INSUFFICIENT_DATA"),
        ("Filling", "2025-02", 5, 4, 25.0, None, 4.5, 9, True, "SURGE"),
        ("Filling", "2025-04", 3, 5, -40.0, None, 4.0, 12, False, "DECLINING")}


def test_behaviour_segments_at_their_edges(spark):
    last = dt.date(2025, 12, 31)
    ago = lambda n: last - dt.timedelta(days=n)
    patients = spark.createDataFrame(
        [(1, ago(366), ago(366), "No"), (8, ago(500), last, "Yes"), (4, ago(500), ago(90), "Yes"), (2, ago(500), ago(91), "No")],
        "total_visits int, first_visit_date date, last_visit_date date, returned_patient string")
    assert rows_of(retention.behavior_segments(patients).select("engagement", "recency", "patients", "share_pct", "churn_pct", "tag")) == {
        ("One-Time", "Churned", 1, 25.0, 100.0, "LOST"), ("Power User", "Active", 1, 25.0, 0.0, "CHAMPION"),
        ("Engaged", "Active", 1, 25.0, 0.0, "LOYAL"), ("Returning", "Lapsing", 1, 25.0, 100.0, "NEEDS ATTENTION")}


def test_patient_slice_and_its_treatments(spark):
    day = dt.date(2025, 1, 1)
    patients = spark.createDataFrame(
        [(1, 30, day, "Implant", "No", "F", 1), (2, 40, day, "Implant", "Yes", "F", 3), (3, 50, day, "Implant", "No", "M", 1)],
        "patient_id long, age int, last_visit_date date, primary_treatment string, returned_patient string, gender string, total_visits int")
    assert rows_of(retention.patient_slice(patients, treatment="Implant", gender="F")) == {(1, 30, day, 2, 1, 1, 50.0)}
    visits = spark.createDataFrame([(1, "Scaling"), (1, "Filling"), (2, "Implant"), (2, "Implant"), (3, "Aligner"), (1, None)],
                                   "patient_id long, treatment_type string")
    top = retention.top_treatments(visits, patients.filter("gender = 'F'"), k=2)
    assert rows_of(top.select("rank", "treatment_type", "visits")) == {(1, "Implant", 2), (2, "Filling", 1)}


def test_best_model_is_one_even_when_tied(spark):
    report = spark.createDataFrame(
        [(m, row, 0.9, 0.8, 0.85) for m in ("v2", "v1") for row in ("accuracy", "macro avg", "Staff")],
        "model string, row_label string, precision double, recall double, f1 double")
    assert rows_of(classify.compare_models(report)) == {("v1", 0.9, 0.9, 0.8, 0.85, True), ("v2", 0.9, 0.9, 0.8, 0.85, False)}


def test_predictions_are_routed_by_label_and_outcome(spark):
    predictions = spark.createDataFrame(
        [(i, "v2", label, guess, label == guess, "x" * 300) for i, (label, guess) in enumerate(
            [("Pricing", "Pricing"), ("Staff", "Staff"), ("Staff", "Pricing"), ("Pricing", "Treatment"), ("Pricing", "Communication")])],
        "review_id long, model string, label string, prediction string, correct boolean, review_text string")
    assert rows_of(classify.confidence_tiers(predictions)) == {
        (0, "v2", "High", "auto"), (1, "v2", "Medium", "monitor"), (2, "v2", "Low", "human"), (3, "v2", "Medium", "monitor"),
        (4, "v2", "Medium", "monitor")}
    assert {r.review_id for r in classify.human_review_queue(predictions).collect()} == {1, 4}
    assert {r.review_id for r in classify.misclassified(predictions).collect()} == {2, 3, 4}
    assert [r.review_id for r in classify.misclassified(predictions, k=1).collect()] == [2]
