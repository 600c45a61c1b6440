"""Appeals, staffing, policy trials, validation and account risk on small tables counted by hand."""

import datetime as dt

from molarwatch.operators import abuse, moderation, quality

DAY = dt.date(2025, 1, 1)


def days(n):
    return DAY + dt.timedelta(days=n)


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def queue_of(spark, severities):
    return spark.createDataFrame(
        [(f"C{i}", i, "a", DAY, s, "P1", 1.0) for i, s in enumerate(severities, 1)],
        "case_id string, review_id long, reviewer_name string, review_date date, severity string, priority string, risk_score double")


def test_latest_appeal_decides_and_only_severe_cases_can_appeal(spark):
    queue = queue_of(spark, ["Critical", "High", "Low", "High"])
    appeals = spark.createDataFrame(
        [(1, 1, days(1), "Upheld"), (2, 1, days(2), "Overturned"), (2, 1, days(2), "Overturned"),
         (3, 3, days(1), "Upheld"), (5, 4, days(1), "Overturned"), (6, 4, days(1), "Upheld")],
        "appeal_id long, review_id long, appeal_date date, outcome string")
    status = moderation.appeal_status(queue, appeals)
    assert rows_of(status.select("review_id", "status", "outcome")) == {
        (1, "Appealed", "Overturned"), (2, "Not Appealed", "N/A"), (3, "Not Eligible", "N/A"), (4, "Appealed", "Upheld")}
    assert rows_of(moderation.appeal_summary(status)) == {(3, 2, 1, 1, 66.7, 50.0)}
    assert rows_of(moderation.appeal_summary(status.filter("review_id = 3"))) == {(0, 0, 0, 0, None, None)}


def test_capacity_and_backlog(spark):
    queue = queue_of(spark, ["Critical"] * 12 + ["High"] * 4 + ["Medium"] * 3 + ["Low"] * 2 + ["Safe"])
    reviews = spark.createDataFrame([(DAY,), (days(14),), (None,)], "review_date date")
    # 12 x 25 + 4 x 15 + 3 x 8 + 2 x 4 = 392 minutes over two weeks
    assert rows_of(moderation.ops_capacity(queue, reviews)) == {
        (12, 4, 3, 2, 1, 6.5, 3.27, 8.7, 1, 5.0, 2, 1.0, 1, 2)}
    staffing = spark.createDataFrame([("four an hour", 15, 1), ("three", 20, 1), ("two", 30, 1)],
                                     "scenario_id string, minutes_per_case int, analysts int")
    assert rows_of(moderation.backlog_clearance(queue, staffing)) == {
        ("four an hour", 4.0, 3.0, 4.0, 4.8, "SLA HEALTHY"), ("three", 3.0, 4.0, 5.3, 6.3, "SLA HEALTHY"),
        ("two", 2.0, 6.0, 8.0, 9.5, "SLA BREACH")}


def test_policy_trial_counts_every_level(spark):
    reviews = spark.createDataFrame(
        [("Treatment", 1), ("Treatment", 3), ("Treatment", None), ("Staff", 1), ("Neutral", 5), ("Positive", 5), (None, 1)],
        "label string, rating int")
    grid = spark.createDataFrame([("strict", 2, True), ("open", 5, False)],
                                 "policy_id string, treatment_threshold int, route_neutral boolean")
    assert rows_of(moderation.policy_backtest(reviews, grid)) == {
        ("strict", "High Risk", 1, 3, -2), ("strict", "Needs Review", 4, 1, 3), ("strict", "Safe", 2, 3, -1),
        ("open", "High Risk", 2, 3, -1), ("open", "Needs Review", 2, 1, 1), ("open", "Safe", 3, 3, 0)}


def test_slice_figures(spark):
    classified = spark.createDataFrame(
        [("Positive", 5, dt.date(2024, 5, 1), "Safe"), ("Treatment", 1, DAY, "High Risk"), ("Staff", 2, DAY, "Needs Review"),
         (None, None, DAY, None)], "label string, rating int, review_date date, risk_level string")
    assert rows_of(moderation.review_slice(classified, year=2025)) == {(3, 0, 0.0, 2, 67.0, 1.5, 1, 33.0, 1, 33.0, 0, 0.0)}
    assert rows_of(moderation.review_slice(classified, year=2025, max_rating=1, label="Treatment", risk="High Risk")) == {
        (1, 0, 0.0, 1, 100.0, 1.0, 1, 100.0, 0, 0.0, 0, 0.0)}
    assert rows_of(moderation.review_slice(classified, year=2000)) == {(0, 0, 0.0, 0, 0.0, None, 0, 0.0, 0, 0.0, 0, 0.0)}


def test_priority_queue_keeps_unlabelled_reviews(spark):
    reviews = spark.createDataFrame(
        [(1, None, 1, DAY, "x", "Treatment"), (2, None, 1, DAY, "x", "Positive"), (3, None, 1, DAY, "x", None),
         (4, None, None, DAY, "x", "Treatment"), (5, None, 1, DAY, None, "Treatment")],
        "review_id long, reviewer_name string, rating int, review_date date, review_text string, label string")
    got = moderation.priority_queue(reviews, days(400)).select("position", "review_id", "reviewer_reviews", "low_rater")
    assert rows_of(got) == {(1, 1, 1, False), (2, 5, 1, False), (3, 3, 1, False)}
    assert moderation.priority_queue(reviews, days(400), k=2).count() == 2


def test_validation_rules_on_awkward_rows(spark):
    patients = spark.createDataFrame([(1, 30, "Implant"), (1, 30, "Implant"), (2, 0, "Laser"), (3, 121, "Laser"), (4, None, None)],
                                     "patient_id long, age int, primary_treatment string")
    reviews = spark.createDataFrame([(1, 5, "Staff", "long enough"), (2, 6, "Staff", "short"), (3, 0, None, None),
                                     (4, None, "staff", "0123456789")],
                                    "review_id long, rating int, label string, review_text string")
    assert rows_of(quality.validation_rules(patients, reviews)) == {
        ("age_range", 2, False), ("rating_range", 2, False), ("known_label", 2, False), ("text_length", 2, False),
        ("patient_duplicates", 1, False), ("review_duplicates", 0, True), ("known_treatment", 1, False)}


def test_data_quality_score_counts_each_fault(spark):
    patients = spark.createDataFrame([(1, 30, "Implant"), (2, 0, "Implant")], "patient_id long, age int, primary_treatment string")
    visits = spark.createDataFrame([(1, None), (2, 1)], "visit_id long, patient_id long")
    reviews = spark.createDataFrame([(1, 6, "Staff", "long enough"), (2, 5, "Staff", "short")],
                                    "review_id long, rating int, label string, review_text string")
    # 100 - 100 x 1 null / (5 x 6 rows) - 5 (rating) - 2 (age) - 0.5 (text)
    got = quality.data_quality_score(patients, visits, reviews)
    assert rows_of(got) == {(89.2, "GOOD", 1, 0, 1, 0, 1, 1)}


def test_account_risk_adds_up_reasons(spark):
    one_a_day = [("mild", 5)] + [("equal", 5)] * 3 + [("low", 2), ("low", 2), ("low", 3), ("low", 3)] + [(f"u{i}", 5) for i in range(20)]
    rows = [(name, rating, days(i)) for i, (name, rating) in enumerate(one_a_day)]
    rows += [(f"crowd{i}", 1, days(len(one_a_day))) for i in range(10)]
    reviews = spark.createDataFrame([(i, *r, "x", "Staff") for i, r in enumerate(rows)],
                                    "review_id long, reviewer_name string, rating int, review_date date, review_text string, label string")
    got = {r.reviewer_name: (r.low_mean, r.equal_ratings, r.on_burst_day, r.score, r.action) for r in abuse.account_risk(reviews).collect()}
    assert got["mild"] == (False, False, False, 0.0, "None")
    assert got["equal"] == (False, True, False, 3.5, "Warning")
    assert got["low"] == (True, False, False, 4.0, "Restricted")  # a mean of exactly 2.5 is low
    assert got["crowd0"] == (True, False, True, 2.0, "Warning")
    summary = abuse.burst_summary(reviews).first()
    assert (summary.days, summary.bursts, summary.complaint_bursts) == (29, 1, 1)


def test_suspicion_summary(spark):
    flags = spark.createDataFrame([(2, True, True, False, False), (1, False, False, True, False), (0, False, False, False, None)],
                                  "flags int, same_day boolean, equal_ratings boolean, prolific boolean, polarised boolean")
    assert rows_of(abuse.suspicion_summary(flags)) == {(3, 1, 33.3, 1, 1, 1, 0)}
