"""Quartile digests against slow counting, and on edited, unrelated, short and missing texts."""

import numpy as np
import pytest

from molarwatch.llm import digests


def slow_counts(data):
    counts = [0] * digests.BUCKETS
    padded = bytes(13) + data
    for i in range(13, len(padded)):
        for near, far in digests.TRIPLETS:
            h = padded[i] * 0x9E3779B1 + (2 * far + 1) * (padded[i - near] * 0x85EBCA6B % 2 ** 32 ^ padded[i - far] * 0xC2B2AE35 % 2 ** 32)
            h %= 2 ** 32
            h = (h ^ h >> 15) * 0x85EBCA6B % 2 ** 32
            counts[h >> 24] += 1
    return counts


@pytest.mark.parametrize("size", [0, 1, 12, 500])
def test_counts_and_quartiles(size, monkeypatch):
    data = np.random.default_rng(size).integers(97, 110, size).astype(np.uint8).tobytes()
    counts = digests.bucket_counts(data)
    assert counts.tolist() == slow_counts(data)
    edges = sorted(counts)[63::64][:3]
    packed = digests.digest(data)[1:]
    assert [packed[i // 4] >> (6 - i % 4 * 2) & 3 for i in range(256)] == [sum(c > e for e in edges) for c in counts]
    monkeypatch.setattr(digests, "SLICE", 37)  # long texts are hashed in slices
    assert digests.bucket_counts(data).tolist() == counts.tolist()


def test_edited_texts_are_nearer_than_others(spark):
    rng = np.random.default_rng(3)
    words = ["".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(300)]
    texts = [" ".join(words[i] for i in rng.integers(0, 300, n)) for n in rng.integers(40, 900, 60)]
    rows = [(t, t[:len(t) * 4 // 5] + texts[i - 1][:len(t) // 5], texts[i - 1]) for i, t in enumerate(texts)]
    rows += [("short", "short", "other"), ("", "", "x"), (None, "", "y")]
    prints = spark.createDataFrame(rows, "a string, b string, c string").select(*(digests.text_digest(c).alias(c) for c in "abc"))
    got = prints.select(digests.digest_likeness("a", "b").alias("edited"), digests.digest_likeness("a", "c").alias("other"),
                        digests.digest_likeness("a", "a").alias("same")).toPandas()
    assert (got.same == 1).all() and (got.edited[60:] == 1).all() and got.other.between(0, 1).all()
    assert got.edited[:60].min() > got.other[:60].max() and got.other[60:].max() < 0.7


def test_missing_digests_and_odd_rows(spark):
    pairs = spark.createDataFrame([(digests.digest(b"x").hex(), None), (None, None), ("00" * 65, "00" * 65)], "a string, b string")
    assert [r[0] for r in pairs.select(digests.digest_likeness("a", "b")).collect()] == [None, None, 1.0]
    docs = spark.createDataFrame([(1, "same", "f"), (1, "same", "f"), (None, None, "f"), (2, "", "f")], "doc_id long, text string, fingerprint string")
    found = digests.document_digests(docs).collect()
    assert len(found) == 4 and found[0] == found[1] and found[2].fingerprint == found[3].fingerprint == "00" * 65
    assert digests.document_digests(docs.limit(0)).count() == 0
