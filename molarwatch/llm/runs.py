"""Periodic runs: stretches of words that repeat with a fixed period, such as lists stuck in a loop.

A run of period q is a maximal pair of equal strings q words apart: strings that differ in the word
before them and in the word after them.  All such pairs of a text lie in its LCP-interval tree.  The
tree is built bottom up from the sorted suffixes; each node keeps the places of its string in text
order and the class of each place by the word to its left.  When two children meet, a place of one
and a neighbouring place of the other are equal for exactly the node's length.  If their left words
differ as well, and they are near enough for the length asked for, the pair is a run with its final
bounds: nothing needs extending, and no run is met twice.

The smaller child is always put into the larger one, so a text of n words takes n log n steps.
Strings shorter than any run needs are left out of the tree, which leaves most texts no tree at all.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from molarwatch.llm.common import texts_of

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_MULTIPLIER = 0x9E3779B97F4A7C15


def recurs(hashes: np.ndarray, width: int) -> bool:
    """Whether any ``width`` neighbouring hashes stand twice in ``hashes`` (64-bit, unsigned)."""
    n = len(hashes) - width + 1
    if n < 2:
        return False
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows += hashes[k:k + n] * np.uint64(pow(_MULTIPLIER, k + 1, 1 << 64))
    windows.sort()
    return bool((windows[1:] == windows[:-1]).any())


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``codes`` in order, and how many codes each shares with the one before it.

    Ranks of ever longer prefixes are kept, each twice as long as the last; they end at the longest
    string that repeats, and give the shared lengths of all neighbours at once."""
    n = len(codes)
    ranks = [np.append(np.unique(codes, return_inverse=True)[1] + 1, 0)]
    width = 1
    while ranks[-1].max() < n:
        after = np.zeros(n + 1, np.int64)
        after[:n + 1 - min(width, n)] = ranks[-1][min(width, n):]
        keys = ranks[-1][:n] * (n + 1) + after[:n]
        ranks.append(np.append(np.unique(keys, return_inverse=True)[1] + 1, 0))
        width *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1][:n] - 1] = np.arange(n)
    shared = np.zeros(n, np.int64)
    a, b = order[:-1], order[1:]
    for k in range(len(ranks) - 2, -1, -1):
        equal = ranks[k][a + shared[1:]] == ranks[k][b + shared[1:]]
        shared[1:] += equal * (1 << k)
    return order, shared


def find_runs(codes: np.ndarray, copies: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``codes``, in order of start and period.

    A run is a stretch with smallest period q and at least ``max(least, copies * q)`` codes (``copies``
    2 or more) that can't grow on either side and keep period q."""
    shortest = max(least - least // copies, copies - 1)  # of the equal strings of any run
    order, shared = sorted_suffixes(codes)
    left = np.concatenate([[-1], codes[:-1]]).tolist()
    found: list[tuple[int, int, int]] = []

    def joined(a: list[int], b: list[int], length: int) -> list[int]:
        """The places of two children of a node in one list; reports the runs between them."""
        small, large = (a, b) if len(a) < len(b) else (b, a)
        reach = length // (copies - 1)
        for k, place in enumerate(small):
            at = bisect_left(large, place)
            if at < len(large) and (k + 1 == len(small) or small[k + 1] > large[at]):
                pair(place, large[at], length, reach)
            if at and (not k or small[k - 1] < large[at - 1]):
                pair(large[at - 1], place, length, reach)
        if len(small) * 8 > len(large):
            return sorted(large + small)
        for place in small:
            large.insert(bisect_left(large, place), place)
        return large

    def pair(first: int, second: int, length: int, reach: int) -> None:
        period = second - first
        if period <= reach and period + length >= least and left[first] != left[second]:
            found.append((first, period + length, period))

    nodes: list[tuple[int, list[int]]] = []  # open nodes from the root down: length, places so far
    last = None
    tops = np.flatnonzero((shared >= shortest) | np.append(shared[1:] >= shortest, False))
    for place, length in zip(order[tops].tolist(), shared[tops].tolist()):
        done = last
        while nodes and nodes[-1][0] > length:
            depth, places = nodes.pop()
            done = joined(places, done, depth)
        if length >= shortest:
            if nodes and nodes[-1][0] == length:
                done = joined(nodes.pop()[1], done, length)
            nodes.append((length, done))
        last = [place]
    while nodes:
        depth, places = nodes.pop()
        last = joined(places, last, depth)
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of(words: list[bytes], copies: int, least: int) -> list[tuple[int, int, int]]:
    """The runs of a text's words; texts in which no string of a run's length repeats have none."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    if not recurs(hashes, max(least - least // copies, copies - 1)):
        return []
    codes: dict[bytes, int] = {}
    return find_runs(np.array([codes.setdefault(w, len(codes)) for w in words]), copies, least)


def periodic_runs(docs: DataFrame, copies: int = 4, least: int = 6) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists ``start, length, period`` in words of each run of at least ``copies`` periods and
    ``least`` words, by start and period.  ``collapsed`` is the text's words, joined by one space,
    without those that a run holds after its first period.  Words are split at ASCII white space.  A
    null, empty or blank text has no runs and collapses to an empty one; repeated rows and rows
    without an id are each reported."""
    def searched(batches):
        for batch in batches:
            found, texts = [], []
            for text in batch["text"]:
                words = text.as_py().encode().split()
                runs = runs_of(words, copies, least)
                if runs:
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, RUNS), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])
    return texts_of(docs).mapInArrow(
        searched, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
