"""Fingerprints that stay alike when a text is edited, for telling versions of a document.

Byte triplets are hashed into 256 buckets.  Each bucket's count is written as its quartile among all
buckets, in two bits, after one byte for the text's length on a logarithmic scale.  The three bytes
of a triplet stand some way apart, so triplets reflect which words follow each other, not only which
words a language has.

Two digests differ by the sum of their quartile steps and length steps, over the largest sum that
their levels allow.  So the difference is between 0 and 1, also for short texts with few triplets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molarwatch.llm.common import texts_of

BUCKETS = 256
TRIPLETS = ((5, 11), (7, 13))  # how far the two earlier bytes of a triplet are from its last one
SLICE = 1 << 20  # bytes hashed at once; bounds memory, not the length of a text
_LEAD = max(back for _, back in TRIPLETS)
_SPREAD = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def bucket_counts(data: bytes) -> np.ndarray:
    """How many byte triplets of ``data`` fall into each bucket.  Zero bytes are thought before the
    text, so that short ones have triplets too."""
    counts = np.zeros(BUCKETS, np.int64)
    padded = bytes(_LEAD) + data
    for at in range(_LEAD, len(padded), SLICE):
        x = np.frombuffer(padded, np.uint8, min(SLICE, len(padded) - at) + _LEAD, at - _LEAD).astype(np.uint32)
        last = x[_LEAD:] * _SPREAD[0]
        for near, far in TRIPLETS:
            h = last + (x[_LEAD - near:len(x) - near] * _SPREAD[1] ^ x[_LEAD - far:len(x) - far] * _SPREAD[2]) * np.uint32(2 * far + 1)
            h ^= h >> np.uint32(15)
            h *= _SPREAD[1]
            counts += np.bincount(h >> np.uint32(24), minlength=BUCKETS)
    return counts


def digest(data: bytes) -> bytes:
    """The length's step on a scale of tenths, then the quartile (0 to 3) of each bucket's count."""
    counts = bucket_counts(data)
    quarter = BUCKETS // 4
    edges = np.sort(counts)[[quarter - 1, 2 * quarter - 1, 3 * quarter - 1]]
    levels = (counts[:, None] > edges).sum(axis=1).reshape(-1, 4)
    length = min(round(math.log(1 + len(data)) / math.log(1.1)), 255)
    return bytes([length]) + (levels << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8).tobytes()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 less the difference of digests, row by row; ``a`` and ``b`` hold one digest's bytes a row."""
    def levels(rows):
        return (rows[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).reshape(-1, BUCKETS).astype(np.int64)

    x, y = levels(a), levels(b)
    length = np.abs(a[:, 0].astype(np.int64) - b[:, 0])
    return 1 - (np.abs(x - y).sum(axis=1) + length) / np.maximum(np.maximum(x, y).sum(axis=1) + length, 1)


def text_digest(text: Column | str) -> Column:
    """The digest of a text column as lowercase hex digits; a null text counts as empty."""
    @F.pandas_udf("string")
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: digest(t.encode()).hex())
    return digests(F.coalesce(text, F.lit("")))


def digest_likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two digest columns are, from 0 to 1 (equal digests); null if either is null."""
    @F.pandas_udf("double")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        known = (x.notna() & y.notna()).to_numpy()
        out = pd.Series([None] * len(x), dtype="Float64")
        rows = [np.frombuffer(bytes.fromhex("".join(c[known])), np.uint8).reshape(-1, 1 + BUCKETS // 4) for c in (x, y)]
        out[known] = likeness(*rows)
        return out
    return alike(a, b)


def document_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs`` (``doc_id``, ``text``).  Equal texts have equal
    fingerprints; repeated rows and rows without an id each get theirs."""
    return texts_of(docs).select("doc_id", text_digest("text").alias("fingerprint"))
