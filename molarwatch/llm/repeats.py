"""Repeated passages: every byte covered by a long string that also starts earlier in the corpus.

A suffix array over all bytes would be many times the corpus.  Two equal strings of ``length`` bytes
hold the same rarest piece at the same place, though, so only suffixes at such anchors need sorting:
an anchor is the piece of ``ANCHOR`` bytes with the smallest hash among all pieces of a string.  The
strings that share one anchor occurrence start at consecutive bytes and form a segment.

1. Segments are keyed by two tokens, the hash of the anchor and that of the whole segment.  Splitters
   sampled from the corpus range-partition them by these leading tokens; buckets sort locally, token
   by token, and equal neighbours are repeats of the first.  An anchor that is shared by unequal
   segments, within a bucket or across the boundary to the next, marks them as partly repeated.
2. The strings of partly repeated segments, few and at the edges of passages, are compared one by one
   in the same way.
3. The repeats of a document are merged and cut out of its text.

Each task folds equal keys before the shuffle, so a passage in very many documents sends one row per
task and batch.  An anchor with very many unequal segments is split over buckets by the second token.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molarwatch.llm.common import hashed_sample, stored, texts_of
from molarwatch.operators.numbering import positions

ANCHOR = 40
SLICE = 1 << 20  # bytes hashed at once; bounds memory, not the length of a text
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
KEYS = pa.schema([("bucket", pa.int32()), ("k1", pa.int64()), ("k2", pa.int64()), ("doc_id", pa.int64()),
                  ("start", pa.int64()), ("n", pa.int32())])
KEYS_SQL = "bucket int, k1 long, k2 long, doc_id long, start long, n int"
REPEAT, PARTLY = 0, 1


class RollingHash:
    """Hashes of any stretch of a slice in constant time, from running sums of scaled bytes."""

    def __init__(self, size: int, multiplier: int):
        powers = lambda m: np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, m, np.uint64))])
        self.up, self.down = powers(multiplier), powers(pow(multiplier, -1, 1 << 64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)])])

    def of(self, sums: np.ndarray, start, end) -> np.ndarray:
        h = (sums[end] - sums[start]) * self.down[start]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))


def slices(ids: list[int], texts: list[bytes], length: int):
    """Texts joined into slices of about ``SLICE`` bytes as (data, doc ids, first bytes, offsets).

    A longer text is cut so that every string of ``length`` bytes lies in exactly one slice."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for doc_id, text in zip(ids, texts):
        for at in range(0, max(len(text) - length + 1, 0), SLICE):
            held.append((doc_id, at, text[at:at + SLICE + length - 1]))
            size += len(held[-1][2])
            if size >= SLICE:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, bytes]]):
    sizes = np.array([len(t) for _, _, t in held])
    return (np.frombuffer(b"".join(t for _, _, t in held), np.uint8), np.array([d for d, _, _ in held]),
            np.array([a for _, a, _ in held]), np.concatenate([[0], np.cumsum(sizes)]))


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` hashes, the place of its smallest one, the first if equal."""
    best, place, covered = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while covered < width:
        step = min(covered, width - covered)
        left = best[:-step] <= best[step:]
        place = np.where(left, place[:-step], place[step:])
        best = np.where(left, best[:-step], best[step:])
        covered += step
    return place


def segment_keys(ids: list[int], texts: list[bytes], length: int, hashers: tuple[RollingHash, RollingHash]) -> list[np.ndarray]:
    """``k1, k2, doc_id, start, n`` of all segments: ``n`` strings that start from ``start`` on."""
    parts = []
    for data, docs, first, offsets in slices(ids, texts, length):
        sums, other = hashers[0].sums(data), hashers[1].sums(data)
        at = np.arange(len(data) - ANCHOR + 1)
        pieces = hashers[0].of(sums, at, at + ANCHOR)
        place = anchors(pieces, length - ANCHOR + 1)
        fresh = np.diff(place, prepend=-1) != 0
        fresh[offsets[:-1]] = True
        after = offsets[1:] - length + 1  # the first string that would leave its text
        fresh[after[after < len(fresh)]] = True
        starts = np.flatnonzero(fresh)
        ends = np.append(starts[1:], len(fresh))
        of = np.searchsorted(offsets, starts, "right") - 1
        keep = starts < after[of]
        starts, ends, of = starts[keep], ends[keep], of[keep]
        parts.append([pieces[place[starts]], hashers[1].of(other, starts, ends + length - 1), docs[of],
                      first[of] + starts - offsets[of], ends - starts])
    return [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 5


def string_keys(text: bytes, ranges: list[tuple[int, int]], length: int, hashers: tuple[RollingHash, RollingHash]):
    """``k1, k2, start`` of each string in ``ranges`` (start, number) of one text."""
    for start, n in ranges:
        data = np.frombuffer(text, np.uint8, n + length - 1, start)
        at = np.arange(n)
        yield (*(h.of(h.sums(data), at, at + length) for h in hashers), start + at)


def token_order(*tokens: np.ndarray) -> np.ndarray:
    """The order of rows by their tokens: sort by the first, then only runs of equals by the next."""
    order = np.argsort(tokens[0], kind="stable")
    if len(tokens) == 1 or len(order) < 2:
        return order
    head = tokens[0][order]
    edges = np.flatnonzero(np.diff(head) != 0) + 1
    lengths = np.diff(np.concatenate([[0], edges, [len(order)]]))
    tied = np.repeat(lengths > 1, lengths)
    rows = order[tied]
    if len(rows):
        run = np.repeat(np.arange(len(lengths)), lengths)[tied]
        inner = rows[token_order(*(t[rows] for t in tokens[1:]))]
        back = np.empty(len(order), np.int64)
        back[rows] = run
        order[tied] = inner[np.argsort(back[inner], kind="stable")]
    return order


def fold(k1, k2, doc_id, start, n):
    """Split rows into the earliest of each key and the repeats after them; both sorted by key."""
    order = token_order(k1, k2, doc_id, start)
    k1, k2, doc_id, start, n = (c[order] for c in (k1, k2, doc_id, start, n))
    again = np.zeros(len(k1), bool)
    again[1:] = (k1[1:] == k1[:-1]) & (k2[1:] == k2[:-1])
    return [c[~again] for c in (k1, k2, doc_id, start, n)], [c[again] for c in (doc_id, start, n)]


def _spans(doc_id: np.ndarray, start: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """Runs of adjoining strings of a document as one row each."""
    order = np.lexsort((start, doc_id))
    doc_id, start, n = doc_id[order], start[order], n[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (doc_id[1:] != doc_id[:-1]) | (start[1:] > (start + n)[:-1])
    at = np.flatnonzero(fresh)
    return [doc_id[at], start[at], np.add.reduceat(n, at) if len(at) else n]


def _rows(bucket, k1, k2, doc_id, start, n) -> pa.RecordBatch:
    size = len(doc_id)
    fill = lambda c: np.full(size, c) if np.isscalar(c) else c
    arrays = [pa.array(fill(c).astype(np.uint64).view(np.int64) if f.name in ("k1", "k2") else fill(c).astype(f.type.to_pandas_dtype()), f.type)
              for c, f in zip((bucket, k1, k2, doc_id, start, n), KEYS)]
    return pa.RecordBatch.from_arrays(arrays, schema=KEYS)


def _bucket_of(k1: np.ndarray, k2: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """The bucket of each key: the number of splitters (rows of two tokens) not above it."""
    bucket = np.searchsorted(splitters[:, 0], k1, "left")
    tied = np.flatnonzero(np.isin(k1, splitters[:, 0]))
    for i in tied:
        same = splitters[bucket[i]:np.searchsorted(splitters[:, 0], k1[i], "right"), 1]
        bucket[i] += np.searchsorted(same, k2[i], "right")
    return bucket


def _dealt(rows, splitters: np.ndarray):
    """Output of a task: keys for their bucket, and what it found repeated itself for any bucket."""
    first, again = fold(*rows)
    yield _rows(_bucket_of(first[0], first[1], splitters), *first)
    spans = _spans(*again)
    yield _rows(spans[0] % (len(splitters) + 1), 0, 0, spans[0], spans[1], -spans[2])


def _gathered(batches) -> list[np.ndarray]:
    parts = [[b[c].to_numpy() for c in KEYS.names] for b in batches]
    return [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 6


def _compare_buckets(keys: DataFrame, splitters: np.ndarray, partly: bool) -> DataFrame:
    """Sort each bucket and report ``kind, doc_id, start, n``: repeats, and partly repeated segments."""
    def compared(batches):
        bucket, k1, k2, doc_id, start, n = _gathered(batches)
        done = n < 0
        found = [(REPEAT, doc_id[done], start[done], -n[done])]
        bucket = bucket[~done]
        first, again = fold(k1[~done].view(np.uint64), k2[~done].view(np.uint64), doc_id[~done], start[~done], n[~done])
        found.append((REPEAT, *_spans(*again)))
        if partly and len(first[0]):
            anchor = first[0]
            shared = np.zeros(len(anchor), bool)
            shared[1:] = anchor[1:] == anchor[:-1]
            shared[:-1] |= shared[1:]
            # A splitter's own anchor has segments on both sides of the boundary.
            found.append((PARTLY, *(c[shared | np.isin(anchor, splitters[:, 0])] for c in first[2:])))
        for kind, *columns in found:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), kind, np.int32)),
                                              *(pa.array(c.astype(np.int64)) for c in columns)], ["kind", "doc_id", "start", "n"])
    dealt = keys.repartitionById(len(splitters) + 1, F.col("bucket"))
    return dealt.mapInArrow(compared, "kind int, doc_id long, start long, n long")


def _hashers(length: int) -> tuple[RollingHash, RollingHash]:
    return tuple(RollingHash(2 * SLICE + 2 * length, m) for m in MULTIPLIERS)


def find_repeats(docs: DataFrame, length: int = 100, buckets: int | None = None, per_bucket: int = 10) -> DataFrame:
    """``doc_id, start, n``: from byte ``start`` on, ``n`` strings of ``length`` bytes that also start
    earlier, in a smaller ``doc_id`` or before in the same text.  ``docs`` has unique ``doc_id``s.

    About ``per_bucket`` documents for each bucket, chosen by a hash of their id, set the splitters; only
    their keys leave the tasks."""
    buckets = buckets or max(docs.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def keys_of(batches, deal):
        hashers = _hashers(length)
        for batch in batches:
            texts = [t.as_py().encode() for t in batch["text"]]
            yield from deal(segment_keys(batch["doc_id"].to_pylist(), texts, length, hashers))

    def tokens_only(rows):
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.uint64).view(np.int64)) for c in rows[:2]], ["k1", "k2"])

    few = hashed_sample(docs, max(per_bucket * buckets, 500)).mapInArrow(lambda b: keys_of(b, tokens_only), "k1 long, k2 long").toArrow()
    tokens = np.column_stack([few[c].to_numpy().astype(np.int64).view(np.uint64) for c in ("k1", "k2")])
    tokens = tokens[token_order(tokens[:, 0], tokens[:, 1])]
    splitters = np.unique(tokens[np.linspace(0, len(tokens) - 1, buckets + 1)[1:-1].astype(int)], axis=0) if len(tokens) else tokens
    found = stored(_compare_buckets(docs.mapInArrow(lambda b: keys_of(b, lambda rows: _dealt(rows, splitters)), KEYS_SQL), splitters, True))

    parts = found.filter(F.col("kind") == PARTLY).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    even = np.linspace(0, 2.0 ** 64, buckets + 1)[1:-1].astype(np.uint64)
    even = np.column_stack([even, np.zeros_like(even)])

    def strings_of(batches):
        hashers = tuple(RollingHash(2 * length + SLICE, m) for m in MULTIPLIERS)
        for batch in batches:
            rows = [[], [], [], []]
            for doc_id, text, ranges in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "ranges"))):
                for k1, k2, start in string_keys(text.encode(), [(r["start"], r["n"]) for r in ranges], length, hashers):
                    for c, values in zip(rows, (k1, k2, np.full(len(start), doc_id), start)):
                        c.append(values)
            if rows[0]:
                columns = [np.concatenate(c) for c in rows]
                yield from _dealt([*columns, np.ones(len(columns[0]), np.int64)], even)

    edges = _compare_buckets(docs.join(parts, "doc_id").select("doc_id", "text", "ranges").mapInArrow(strings_of, KEYS_SQL), even, False)
    return found.filter(F.col("kind") == REPEAT).unionByName(edges).select("doc_id", "start", "n")


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document of ``docs`` (``doc_id``, ``text``) without its repeated bytes.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` with the remaining bytes in ``kept``.  A null
    text is empty; texts shorter than ``length`` are kept whole.  Every row gets its result: rows that
    share an id come in the order of their texts, and rows without one come last."""
    texts, ids = texts_of(docs), None
    if not texts.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        placed = stored(positions(texts, [F.col("doc_id").asc_nulls_last(), F.col("text").asc()], "place"))
        texts, ids = placed.select(F.col("place").alias("doc_id"), "text"), placed.select("place", F.col("doc_id").alias("_id"))
    # No id is null by now.  Saying so gives both joins of the texts the same plan, so they share one shuffle.
    texts = texts.filter("doc_id is not null")
    repeats = find_repeats(texts, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "repeats"))):
                data, kept, at, removed, spans = text.encode(), [], 0, 0, 0
                for start, n in sorted((r["start"], r["n"]) for r in found or ()):
                    end = start + n + length - 1
                    if end <= at:
                        continue
                    if start > at or not spans:
                        kept.append(data[at:start])
                        spans += 1
                        at = start
                    removed += end - at
                    at = end
                kept.append(data[at:])
                rows.append((doc_id, len(data), removed, spans, b"".join(kept)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    left = texts.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left if ids is None else left.join(ids, left["doc_id"] == ids["place"]).select(
        F.col("_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
