"""Burst, reviewer and duplicate detection against brute-force versions on small inputs."""

from __future__ import annotations

import datetime as dt
import difflib
import itertools
import random
import statistics
import time

import pytest

from molarwatch.functions.text import normalise_text
from molarwatch.operators import abuse as D

SCHEMA = "review_id bigint, reviewer_name string, rating int, review_date date, review_text string, label string"


@pytest.fixture(scope="module")
def reviews(spark):
    rng = random.Random(3)
    base = dt.date(2025, 1, 1)
    words = ["pain", "crown", "wait", "staff", "bill", "clean", "smile", "late", "kind", "rude"]
    rows = []
    for i in range(400):
        day = base + dt.timedelta(days=rng.choice([0, 1, 2, 3, 5, 8, 13, 21]) if i % 5 else rng.randint(0, 40))
        text = " ".join(rng.choice(words) for _ in range(rng.randint(3, 12)))
        rows.append((i, rng.choice(["ann", "bob", "Anonymous", "anonymous ", None, f"user{i % 37}"]),
                     rng.choice([1, 2, 3, 4, 5, None, 9]), day if i % 17 else None, text,
                     rng.choice(["Treatment", "Staff", "Positive", "Neutral", "Pricing", None, "Billing"])))
    return spark.createDataFrame(rows, SCHEMA)


def test_daily_bursts_match_direct_computation(reviews):
    rows = [r for r in reviews.collect() if r.review_date is not None]
    per_day: dict = {}
    for r in rows:
        per_day.setdefault(r.review_date, []).append(r)
    days = sorted(per_day)
    counts = [len(per_day[d]) for d in days]
    mean, sd = statistics.mean(counts), statistics.stdev(counts)
    got = {r.day: r for r in D.daily_bursts(reviews).collect()}
    assert sorted(got) == days
    for i, d in enumerate(days):
        prior = counts[max(0, i - 7):i]
        baseline = round(statistics.mean(prior) if prior else mean, 2)
        assert got[d].reviews == counts[i]
        assert got[d].baseline == pytest.approx(baseline)
        assert got[d].static_burst == (counts[i] > mean + 2 * sd)
        assert got[d].rolling_burst == (counts[i] > 2 * got[d].baseline)


def test_suspicious_flags(spark):
    d = dt.date(2025, 3, 1)
    rows = [
        (1, "sam", 5, d, "a", "Positive"), (2, "sam", 5, d, "b", "Positive"), (3, "sam", 5, d, "c", "Staff"),
        (4, "pat", 1, d, "d", "Treatment"), (5, "pat", 5, d + dt.timedelta(days=1), "e", "Positive"),
        (6, "solo", 3, d, "f", None), (7, None, 1, d, "g", "Staff"),
    ]
    got = {r.reviewer_name: r for r in D.suspicious_reviewers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert None not in got
    sam = got["sam"]
    assert (sam.same_day, sam.equal_ratings, sam.prolific, sam.polarised, sam.flags, sam.level) == \
        (True, True, True, False, 3, "High")
    pat = got["pat"]
    assert (pat.same_day, pat.equal_ratings, pat.prolific, pat.polarised, pat.level) == (False, False, False, True, "Low")
    assert got["solo"].level == "Clean" and got["solo"].distinct_labels == 0


def test_repeat_reviewer_rank_and_labels(spark):
    d = dt.date(2025, 3, 1)
    rows = [(1, "a", 1, d, "x", "Treatment"), (2, "a", 2, d, "y", "Staff"), (3, "a", 1, d - dt.timedelta(days=3), "z", None),
            (4, "b", 5, d, "x", "Positive"), (5, "b", 1, d, "y", "Pricing"),
            (6, "c", 4, d, "x", "Positive"), (7, "c", 4, d, "y", "Positive"), (8, "solo", 4, d, "x", "Positive")]
    got = {r.reviewer_name: r for r in D.repeat_reviewers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"a", "b", "c"}
    assert (got["a"].volume_rank, got["b"].volume_rank, got["c"].volume_rank) == (1, 2, 2)
    assert got["a"].labels == "Treatment, Staff"
    assert got["a"].pattern == "HIGH RISK"
    assert got["b"].pattern == "REVIEW INCONSISTENCY"


def test_exact_duplicates_group_case_and_space_variants(spark):
    rows = [(1, "a", 1, None, "Great  Service", "Positive"), (2, "b", 1, None, "great service　", "Positive"),
            (3, "c", 1, None, "GREAT\tSERVICE", "Positive"), (4, "d", 1, None, "other", "Positive"),
            (5, "e", 1, None, "   ", "Positive"), (6, "f", 1, None, None, "Positive")]
    got = {r.review_id: r.group_size for r in D.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 3, 2: 3, 3: 3}


def _brute_near(rows, threshold=0.85):
    norm = {}
    for r in rows:
        t = " ".join((r.review_text or "").lower().split())
        if t:
            norm.setdefault(t, r.review_id)
            norm[t] = min(norm[t], r.review_id)
    reps = sorted((rid, t) for t, rid in norm.items())
    out = {}
    for (ia, ta), (ib, tb) in itertools.combinations(reps, 2):
        if ta[:40] == tb[:40]:
            ratio = difflib.SequenceMatcher(None, ta, tb).ratio()
            if ratio >= threshold:
                out[(ia, ib)] = round(ratio, 4)
    return out


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(11)
    stem = "the hygienist was gentle and explained every step "
    rows = []
    for i in range(160):
        tail = "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(0, 60)))
        text = stem + tail
        if i % 4 == 0 and rows:
            prev = rows[-1][4]
            pos = rng.randint(0, len(prev))
            text = prev[:pos] + rng.choice("xyz") + prev[pos:]
        if i % 9 == 0:
            text = text.upper() + "  "
        rows.append((i, f"r{i % 13}", 3, None, text, "Staff"))
    rows.append((999, "r1", 3, None, None, "Staff"))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.id_a, r.id_b): r.similarity for r in D.near_duplicate_pairs(df, block_rows=16).collect()}
    assert got == _brute_near(df.collect())
    assert got


def test_same_day_pairs_are_all_unordered_pairs(spark):
    d = dt.date(2025, 5, 5)
    rows = [(i, "x", 1, d, "t", "Staff") for i in range(5)] + [(9, "x", 1, d + dt.timedelta(days=1), "t", "Staff"),
                                                                 (10, None, 1, d, "t", "Staff")]
    got = {(r.id_a, r.id_b) for r in D.same_day_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == set(itertools.combinations(range(5), 2))


def test_whitespace_normalisation_matches_python(spark):
    # Made-up texts exercising every kind of Unicode white space Python splits on.
    samples = ["a　b", "a\u001fb", " x\t\ny ", " lead", "trail ", "no-space", "", None]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r.n for r in df.select(normalise_text("t").alias("n")).collect()]
    assert got == [" ".join((s or "").lower().split()) for s in samples]


def test_lcs_bounds_difflib_matches():
    import difflib
    rng = random.Random(2)

    def dp(a, b):
        prev = [0] * (len(b) + 1)
        for x in a:
            cur = [0]
            for j, y in enumerate(b):
                cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
            prev = cur
        return prev[-1]

    for _ in range(500):
        a = "".join(rng.choice("abc d") for _ in range(rng.randint(0, 40)))
        b = "".join(rng.choice("abc d") for _ in range(rng.randint(0, 40)))
        assert D.lcs_length(a, b) == dp(a, b)
        matched = sum(m.size for m in difflib.SequenceMatcher(None, a, b).get_matching_blocks())
        assert matched <= D.lcs_length(a, b)
        r = difflib.SequenceMatcher(None, a, b).ratio()
        assert D.ratio_reaching(a, b, 0.6) == (r if r >= 0.6 else None)


@pytest.mark.parametrize("alphabet", ["ab", "abcd", "abcdefghij \u00e9\U0001F600"])
def test_matched_length_equals_difflib(alphabet, monkeypatch):
    monkeypatch.setattr(D, "SMALL", 4)  # so that short texts take the way of long ones
    rng = random.Random(len(alphabet))
    for _ in range(150):
        a = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) * rng.choice([1, 1, 3])
        b = list(a) if rng.random() < 0.5 else [rng.choice(alphabet) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 6)):
            b.insert(rng.randint(0, len(b)), rng.choice(alphabet))
        b = "".join(b)
        assert D.matched_length(a, b) == sum(m.size for m in difflib.SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())


def test_long_texts_are_compared_quickly():
    rng = random.Random(5)
    text = " ".join(rng.choice("the dentist was late again and nobody told us why it hurt".split()) for _ in range(9000))
    edited = text[:9000] + "#" + text[9000:20000] + "#" + text[20000:]
    start = time.process_time()
    assert D.ratio_reaching(text, edited, 0.85) == 2 * len(text) / (2 * len(text) + 2)
    assert time.process_time() - start < 5
