"""Periodic runs against a search that tries every period at every place."""

import numpy as np
import pytest

from molarwatch.llm import queries, runs


def every_run(words, copies=4, least=6):
    """Maximal stretches of each period, the smallest period of a stretch only."""
    found = {}
    for period in range(1, len(words) // copies + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, copies * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("copies,least", [(4, 6), (2, 2), (3, 5)])
def test_runs_equal_a_full_search(copies, least):
    rng = np.random.default_rng(copies)
    seen = 0
    for _ in range(400):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(1, 60))
        half = len(words) // 2
        words[half:] = words[half + np.arange(len(words) - half) % min(rng.integers(1, 6), len(words) - half)]
        expected = every_run(words.tolist(), copies, least)
        assert runs.find_runs(words, copies, least) == expected
        assert runs.runs_of([b"%d" % w for w in words], copies, least) == expected
        seen += len(expected)
    assert seen > 200


def test_long_loops_take_little_time():
    for period in (1, 7, 9000):
        words = np.random.default_rng(1).integers(0, 10 ** 6, period)[np.arange(100_000) % period]
        assert runs.find_runs(words) == [(0, 100_000, period)]


def test_report_on_odd_rows(spark):
    texts = ["so it goes on and on and on and on and on", None, "", " \n", "no no no no no", "no\nno no\tno no  no end",
             "a b a b a b a b c c c c c c", "plain words only", "plain words only"]
    rows = [(i if i != 7 else None, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start string")
    got = {r.doc_id: r for r in runs.periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    assert {i: [tuple(x) for x in r.runs] for i, r in got.items() if r.runs} == {
        0: [(3, 9, 2)], 5: [(0, 6, 1)], 6: [(0, 8, 2), (8, 6, 1)]}
    assert got[0].collapsed == "so it goes on and" and got[5].collapsed == "no end" and got[6].collapsed == "a b c"
    assert got[1].collapsed == got[2].collapsed == got[3].collapsed == "" and got[None].collapsed == "plain words only"
    best = {r.doc_id: tuple(r)[1:6] for r in queries.run_report(docs).collect()}
    assert best[6] == (2, 8, 6, 1, 6000) and best[0] == (1, 3, 9, 2, 4500) and best[1] == (0, None, None, None, None)
    assert runs.periodic_runs(docs.limit(0)).count() == queries.run_report(docs.limit(0)).count() == 0
