"""Hold-out split, reply normalisation and evaluation tables on small made-up predictions."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from molarwatch.operators import classify as G
from molarwatch.plans import reports

LABELS = ["Positive", "Treatment", "Communication", "Waiting Time", "Pricing", "Staff", "Neutral"]


def test_stratified_split_sizes(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(LABELS + ["Billing", None]), None if i % 50 == 0 else "t") for i in range(1000)]
    df = spark.createDataFrame(rows, "review_id bigint, label string, review_text string")
    got = G.stratified_split(df).collect()
    eligible = [r for r in rows if r[1] in LABELS and r[2] is not None]
    assert len(got) == len(eligible)
    n = len(eligible)
    n_test = math.ceil(0.3 * n)
    counts = Counter(r[1] for r in eligible)
    quotas = {k: n_test * c // n for k, c in counts.items()}
    left = n_test - sum(quotas.values())
    for k in sorted(counts, key=lambda k: (-(n_test * counts[k] % n), k))[:left]:
        quotas[k] += 1
    assert Counter(r.label for r in got if r.split == "test") == Counter(quotas)
    again = G.stratified_split(df.repartition(5)).collect()
    assert {r.review_id: r.split for r in got} == {r.review_id: r.split for r in again}


def test_normalize_responses(spark):
    # Made-up model replies in the loose formats seen in practice.
    replies = [(1, "treatment"), (2, "  Staff \n"), (3, "Category: Waiting Time"), (4, "**Pricing**"),
               (5, "It is about staff and treatment."), (6, "N/A"), (7, ""), (8, None)]
    df = spark.createDataFrame([(i, "v1", r) for i, r in replies], "review_id bigint, template string, response string")
    got = {r.review_id: (r.prediction, r.invalid) for r in G.normalize_responses(df).collect()}
    assert got[1] == ("Treatment", False)
    assert got[2] == ("Staff", False)
    assert got[3] == ("Waiting Time", False)
    assert got[4] == ("Pricing", False)
    assert got[5] == ("Treatment", False)
    assert got[6] == ("Neutral", True) and got[7] == ("Neutral", True) and got[8] == ("Neutral", True)


@pytest.fixture(scope="module")
def predictions(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        label = rng.choice(LABELS[:5])
        pred = label if rng.random() < 0.7 else rng.choice(LABELS)
        rows.append((i, rng.choice(["m1", "m2"]), label, pred, pred == label, rng.choice([1, 2, 3, 4, 5, None])))
    return spark.createDataFrame(rows, "review_id bigint, model string, label string, prediction string, "
                                       "correct boolean, rating int")


def test_classification_report_matches_direct_computation(predictions):
    rows = predictions.collect()
    report = {(r.model, r.row_label): r for r in G.classification_report(predictions).collect()}
    for model in ("m1", "m2"):
        mine = [r for r in rows if r.model == model]
        labels = sorted({r.label for r in mine} | {r.prediction for r in mine})
        f1s = []
        for lab in labels:
            tp = sum(r.label == lab and r.prediction == lab for r in mine)
            pp = sum(r.prediction == lab for r in mine)
            sp = sum(r.label == lab for r in mine)
            p = tp / pp if pp else 0.0
            rc = tp / sp if sp else 0.0
            f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
            f1s.append(f1)
            got = report[(model, lab)]
            assert (got.precision, got.recall, got.f1, got.support) == pytest.approx((p, rc, f1, sp))
        assert report[(model, "macro avg")].f1 == pytest.approx(sum(f1s) / len(f1s))
        assert report[(model, "accuracy")].precision == pytest.approx(sum(r.correct for r in mine) / len(mine))


def test_confusion_matrix_has_every_cell(predictions):
    cm = G.confusion_matrix(predictions).collect()
    assert len(cm) == 2 * len(LABELS) ** 2
    assert sum(r.reviews for r in cm) == predictions.count()


def test_threshold_metrics(predictions):
    rows = predictions.collect()
    got = {r.threshold: r for r in G.threshold_metrics(predictions).collect()}
    for t in range(1, 6):
        esc = [r.prediction == "Treatment" and (r.rating if r.rating is not None else 3) <= t for r in rows]
        viol = [r.label == "Treatment" for r in rows]
        tp = sum(e and v for e, v in zip(esc, viol))
        fp = sum(e and not v for e, v in zip(esc, viol))
        assert (got[t].tp, got[t].fp) == (tp, fp)


def test_review_classifier_accuracy_floor(spark, small_dir):
    from molarwatch.plans import tables as PT
    reviews = PT.reviews(spark, small_dir)
    split = G.stratified_split(reviews)
    rows = reviews.join(split.select("review_id", "split"), "review_id")
    train = rows.filter("split = 'train'")
    test = rows.filter("split = 'test'")
    model = G.fit_review_classifier(train)
    preds = G.classify_reviews(model, test)
    acc = preds.selectExpr("avg(cast(label = prediction as double)) a").first().a
    assert acc >= 0.75
    assert preds.count() == test.count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_weights_need_no_shuffle(spark):
    rows = spark.createDataFrame([(1, "Good bad, bad."), (2, None), (3, "good"), (4, "other")], "review_id bigint, review_text string")
    weights = G.tfidf_features(rows, rows, G.TfidfModel(["good", "bad"], [1.0, 2.0], []))
    assert "hashpartitioning" not in _plan(weights)
    got = {(r.review_id, r.term): r.weight for r in weights.collect()}
    assert got == pytest.approx({(1, "good"): 1 / 17 ** 0.5, (1, "bad"): 4 / 17 ** 0.5, (3, "good"): 1.0})


def test_split_rows_are_stored_with_their_texts(spark, tmp_path):
    rows = [(i, f"n{i}", 3, None, f"text {i}", ("Staff", "Neutral")[i % 2]) for i in range(20)] + [(20, "n", 3, None, None, "Staff")]
    spark.createDataFrame(rows + rows[:3], "review_id bigint, reviewer_name string, rating int, review_date date, review_text string, label string") \
        .write.parquet(str(tmp_path / "reviews.parquet"))
    train, test = reports._split_rows(spark, str(tmp_path))
    assert "Join" not in _plan(train) and "Aggregate" not in _plan(test)
    got = sorted((r.review_id, r.review_text) for part in (train, test) for r in part.collect())
    assert got == [(i, f"text {i}") for i in range(20)] and test.count() == 6


def test_hold_out_is_found_without_sorting_all_reviews(spark):
    rows = spark.createDataFrame([(i, LABELS[i % 3], "t") for i in range(500)], "review_id bigint, label string, review_text string")
    split = G.stratified_split(rows)
    assert "rangepartitioning" not in _plan(split) and "SortMergeJoin" not in _plan(split)
    order = rows.selectExpr("label", "review_id", "xxhash64(42, review_id) h").orderBy("h", "review_id").collect()
    held = {r.review_id for r in split.filter("split = 'test'").collect()}
    assert len(held) == 150
    for label in LABELS[:3]:
        ids = [r.review_id for r in order if r.label == label]
        assert held & set(ids) == set(ids[:50])
