"""Statistical tests against closed forms and direct computation on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from molarwatch.functions.distributions import chi2_sf, f_sf
from molarwatch.operators import stats as S


@pytest.mark.parametrize("x", [0.1, 1.0, 3.3, 12.0])
def test_chi2_tail_closed_forms(x):
    assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-9)
    assert chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)


@pytest.mark.parametrize("f,d2", [(0.5, 7), (3.0, 20), (9.0, 3)])
def test_f_tail_closed_form(f, d2):
    assert f_sf(f, 2, d2) == pytest.approx((1 + 2 * f / d2) ** (-d2 / 2), rel=1e-9)


def test_anova_matches_direct_computation(spark):
    groups = {"a": [1, 2, 2, 3], "b": [4, 5, 6], "c": [2, 9, 1, 1, 7]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(None, 3), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = S.anova(df, "g", "v").first()
    allv = np.concatenate([np.array(v, float) for v in groups.values()])
    ssb = sum(len(v) * (np.mean(v) - allv.mean()) ** 2 for v in groups.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
    d1, d2 = len(groups) - 1, len(allv) - len(groups)
    f = (ssb / d1) / (ssw / d2)
    assert got.f_stat == pytest.approx(round(f, 4))
    assert got.n == len(allv) and got.groups == 3


def _direct_chi2(table, yates):
    t = np.array(table, float)
    e = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
    dev = np.abs(t - e)
    if yates:
        dev = np.maximum(dev - 0.5, 0)
    return float((dev ** 2 / e).sum())


def test_chi_square_counts_empty_cells(spark):
    table = {("x", "p"): 10, ("x", "q"): 0, ("x", "r"): 4, ("y", "p"): 3, ("y", "q"): 8, ("y", "r"): 5}
    rows = [(a, b) for (a, b), n in table.items() for _ in range(n)] + [(None, "p"), ("x", None)]
    got = S.chi_square(spark.createDataFrame(rows, "a string, b string"), "a", "b").first()
    assert got.dof == 2
    assert got.chi2 == pytest.approx(round(_direct_chi2([[10, 0, 4], [3, 8, 5]], False), 4))
    assert got.p_value == pytest.approx(round(math.exp(-_direct_chi2([[10, 0, 4], [3, 8, 5]], False) / 2), 6))


def test_chi_square_applies_continuity_correction_at_one_dof(spark):
    rows = [("x", "p")] * 12 + [("x", "q")] * 5 + [("y", "p")] * 4 + [("y", "q")] * 9
    got = S.chi_square(spark.createDataFrame(rows, "a string, b string"), "a", "b").first()
    assert got.dof == 1
    assert got.chi2 == pytest.approx(round(_direct_chi2([[12, 5], [4, 9]], True), 4))


def test_cohens_kappa(spark):
    pairs = [("Treatment", "Treatment")] * 6 + [("Staff", "Staff")] * 3 + [("Staff", "Treatment")] \
        + [("Positive", " ")] + [("Positive", None)]
    got = S.label_agreement(spark.createDataFrame(pairs, "original_label string, second_label string")).first()
    po = 9 / 10
    pe = (6 * 7 + 4 * 3) / 100
    assert got.pairs == 10
    assert got.agreement_pct == 90.0
    assert got.kappa == pytest.approx(round((po - pe) / (1 - pe), 3))


def test_no_agreement_row_when_a_second_label_is_invalid(spark):
    pairs = [("Treatment", "Treatment"), ("Staff", "Billing")]
    df = spark.createDataFrame(pairs, "original_label string, second_label string")
    assert S.label_agreement(df).count() == 0


def test_wilson_interval(spark):
    preds = [("m", True)] * 74 + [("m", False)] * 16
    got = S.accuracy_interval(spark.createDataFrame(preds, "model string, correct boolean")).first()
    assert got.accuracy_pct == 82.22
    assert (got.ci_low, got.ci_high) == (73.1, 88.8)


def test_relabel_sample_is_exact_and_repeatable(spark):
    reviews = spark.createDataFrame([(i, f"text {i}", "Staff") for i in range(200)],
                                    "review_id bigint, review_text string, label string")
    a = [r.review_id for r in S.relabel_sample(reviews).collect()]
    b = [r.review_id for r in S.relabel_sample(reviews.repartition(7)).collect()]
    assert len(a) == 30 and len(set(a)) == 30 and sorted(a) == sorted(b)
