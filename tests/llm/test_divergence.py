"""Source divergence against plain counting and sorting in whole numbers."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from molarwatch.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, item string, n long"


def report(rows, least, top):
    """The whole report for (text, lang, source) rows, with Python's integers."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in [[x or "" for x in row] for row in rows]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        names = [s for x, s in groups if x == lang]

        def share(sources):
            total = sum(counts[lang, s][t] for s in sources for t in kept)
            return {t: 1 + 10 ** 9 * (sum(counts[lang, s][t] for s in sources) + 2) // (total + 2 * len(kept)) for t in kept}

        own, common = share([source]), share(names)
        parts = {"pair": {o: sum(distance(own[t], share([o])[t]) for t in kept) for o in names if o != source},
                 "term": {t: distance(own[t], common[t]) for t in kept if counts[lang, source][t] and own[t] > common[t]}}
        for part, values in parts.items():
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))
            out |= {(lang, source, part, item, values[item], i + 1) for i, item in enumerate(ranked) if part == "pair" or i < top}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "été", "ß", "Ω", "zu") for b in "abcdefgh"]
    made = []
    for i in range(240):
        source = f"s{min(i % 7, 3)}"
        favoured = words[(i % 4) * 9:] if i % 3 else words
        text = " ".join(favoured[int(k)] for k in rng.zipf(1.4, rng.integers(0, 40)) if k < len(favoured))
        made.append((text.replace(" ", "7", 2), ("en", "fr", None)[i % 3], source))
    # a source without terms, a language without kept terms, nulls and repeated rows
    return made + [("12 34", "en", "digits"), (None, "en", None), ("only once", "xx", "a"), (None, "xx", "b"), ("", None, "")] + made[:9]


@pytest.mark.parametrize("least,top", [(10, 10), (1, 3), (1000, 10)])
def test_report_equals_plain_counting(spark, rows, least, top):
    docs = spark.createDataFrame([(None, *row, "x", 1) for row in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in divergence.source_divergence(docs, least, top).collect()]
    assert len(got) == len(set(got)) and set(got) == report(rows, least, top)


def test_empty_table_gives_an_empty_report(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skyband_holds_what_fewer_than_k_others_dominate():
    rng = np.random.default_rng(0)
    for k in (1, 3, 10):
        group, lang, place = rng.integers(0, 12, 700), rng.integers(0, 12, 700), rng.permutation(700)
        over = (group[:, None] >= group) & (lang[:, None] <= lang) & (place[:, None] < place)
        assert sorted(divergence.skyband(group, lang, place, k)) == np.flatnonzero(over.sum(axis=0) < k).tolist()


def test_shares_are_exact_for_very_large_counts():
    counts, total = [0, 7, 10 ** 10, 3 * 10 ** 13], 8 * 10 ** 13
    got = divergence.shares(np.array(counts), np.int64(total), 10 ** 9)
    assert got.tolist() == [1 + 10 ** 9 * (n + 2) // (total + 2 * 10 ** 9) for n in counts]
