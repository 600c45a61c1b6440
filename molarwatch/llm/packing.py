"""Packing documents into fixed-length training sequences by fitted length patterns.

Only the histogram of piece lengths decides how pieces combine, and it has at most one entry per
token of a sequence, whatever the corpus holds.  Patterns of up to three length classes that fill a
sequence are enumerated, non-negative least squares finds how often each is to be repeated to use
up the histogram, the counts are rounded, and what is left over goes, longest first, to the open
sequence it fills best.  The plan is a small table of slots; a piece finds its place by its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molarwatch.llm.common import small_batches, stored, texts_of
from molarwatch.llm.tokens import default_tokenizer, encode_texts
from molarwatch.operators.numbering import positions

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, length: int, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """The ids of every whole text with ``end_id`` after them, cut only where longer than ``length``.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty text is ``end_id`` alone."""
    tokenizer = tokenizer or default_tokenizer()

    def cut(batches):
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_texts(batch["text"], tokenizer, end_id)):
                rows += [(doc_id, k, at, min(length, len(ids) - at), ids[at:at + length].astype("<u4").tobytes())
                         for k, at in enumerate(range(0, len(ids), length))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return texts_of(docs).mapInArrow(cut, PIECES)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 1000) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|: columns enter while they reduce the error, and leave
    when a fit over the entered ones would make them negative."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            fit = np.zeros_like(x)
            fit[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (fit <= 0)
            if not below.any():
                x = fit
                break
            share = (x[below] / np.maximum(x[below] - fit[below], 1e-300)).min()
            x = np.maximum(x + share * (fit - x), 0)
            active &= x > 1e-12 * max(1.0, x.max())
            x[~active] = 0
    return x


def length_patterns(classes: int) -> list[tuple[int, ...]]:
    """All sets of one to three length classes that together fill a sequence of ``classes``."""
    return [(classes,), *((i, classes - i) for i in range(1, classes // 2 + 1)),
            *((i, j, classes - i - j) for i in range(1, classes // 3 + 1) for j in range(i, (classes - i) // 2 + 1))]


class SlotPlan:
    """Slots for the pieces of a length histogram.

    ``space[r]`` lists runs of equally filled sequences with room ``r``, as (first sequence, number).
    One slot row places a run of pieces of one length, ``copies`` per sequence, at one offset."""

    def __init__(self, histogram: np.ndarray):
        self.left = histogram.astype(np.int64).copy()
        self.length = len(histogram) - 1
        self.used = np.zeros_like(self.left)
        self.space: list[list[tuple[int, int]]] = [[] for _ in self.left]
        self.open = np.zeros(len(self.left), bool)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int, int]] = []

    def _put(self, size: int, first: int, n: int, copies: int, room: int) -> int:
        """Place ``copies`` pieces of ``size`` in each of ``n`` sequences that have ``room``."""
        count = n * copies
        self.rows.append((size, int(self.used[size]), int(self.used[size]) + count, copies, first, self.length - room))
        self.used[size] += count
        self.left[size] -= count
        return room - size * copies

    def _keep(self, room: int, first: int, n: int) -> None:
        if n and room:
            self.space[room].append((first, n))
            self.open[room] = True

    def _new(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def fill(self, members: list[range], repeats: int) -> None:
        """Open up to ``repeats`` sequences with one piece from each class of lengths in ``members``.

        The last piece may be longer than its class, to use the room that the others leave of theirs."""
        while repeats > 0:
            want: dict[int, int] = {}
            for k, sizes in enumerate(members, 1):
                if k == len(members):
                    sizes = range(sizes.start, self.length - sum(s * n for s, n in want.items()) + 1)
                size = next((s for s in reversed(sizes) if self.left[s] > want.get(s, 0)), None)
                if size is None:
                    return
                want[size] = want.get(size, 0) + 1
            n = min(repeats, *(int(self.left[s]) // k for s, k in want.items()))
            first, room = self._new(n), self.length
            for size, copies in want.items():
                room = self._put(size, first, n, copies, room)
            self._keep(room, first, n)
            repeats -= n

    def fill_rest(self) -> None:
        """Each remaining piece, longest first, into the fullest sequence that has room for it."""
        for size in range(self.length, 0, -1):
            while self.left[size]:
                rooms = np.flatnonzero(self.open[size:])
                if len(rooms):
                    room = size + int(rooms[0])
                    first, n = self.space[room].pop()
                    self.open[room] = bool(self.space[room])
                else:
                    room = self.length
                    n = -(-int(self.left[size]) // (room // size))
                    first = self._new(n)
                copies = min(room // size, int(self.left[size]))
                took = min(n, int(self.left[size]) // copies)
                self._keep(self._put(size, first, took, copies, room), first, took)
                self._keep(room, first + took, n - took)


def plan_slots(histogram: np.ndarray, class_width: int = 16) -> pd.DataFrame:
    """Slots for ``histogram[n]`` pieces of each length n, in as few sequences as the method finds."""
    length = len(histogram) - 1
    width = min(class_width, length)
    classes = -(-length // width)
    of = [range((c - 1) * width + 1, min(c * width, length) + 1) for c in range(1, classes + 1)]
    target = np.array([histogram[r.start:r.stop].sum() for r in of], float)
    patterns = length_patterns(classes)
    uses = np.zeros((classes, len(patterns)))
    for k, pattern in enumerate(patterns):
        for c in pattern:
            uses[c - 1, k] += 1
    repeats = np.rint(nonnegative_least_squares(uses, target)).astype(np.int64)
    plan = SlotPlan(histogram)
    for k in np.argsort(-repeats, kind="stable"):
        # The largest class may end above ``length`` when the width does not divide it.
        if repeats[k] and sum(of[c - 1][-1] for c in patterns[k]) <= length:
            plan.fill([of[c - 1] for c in reversed(patterns[k])], int(repeats[k]))
    plan.fill_rest()
    return pd.DataFrame(plan.rows, columns=["_length", "_from", "_to", "_copies", "_first", "_offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to ``pieces`` of up to ``length`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; other columns are kept.  It is read more
    than once, so pass a stored table.  Repeated rows are packed once each.  An empty table stays
    empty.  The slot table that is broadcast grows with ``length``, not with the number of pieces."""
    spark = pieces.sparkSession
    histogram = np.zeros(length + 1, np.int64)
    for size, n in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[size] = n
    slots = spark.createDataFrame(plan_slots(histogram), "_length long, _from long, _to long, _copies long, _first long, _offset long")
    ranked = positions(pieces, [F.col("doc_id").asc_nulls_first(), F.col("piece").asc()], "_rank", ["length"])
    within = F.col("_rank") - 1 - F.col("_from")
    return ranked.join(
        F.broadcast(slots), (F.col("length") == F.col("_length")) & (F.col("_rank") > F.col("_from")) & (F.col("_rank") <= F.col("_to"))
    ).select(*pieces.columns, (F.col("_first") + F.floor(within / F.col("_copies"))).cast("long").alias("sequence_id"),
             (F.col("_offset") + F.pmod(within, F.col("_copies")) * F.col("length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, length: int = 2048, tokenizer: str | None = None, end_id: int = 0,
                   keep_ids: bool = True) -> DataFrame:
    """``docs`` as packed pieces: ``doc_id, piece, start, length, ids_crc32[, ids], sequence_id, offset``."""
    pieces = token_pieces(docs, length, tokenizer, end_id).withColumn("ids_crc32", F.crc32("ids"))
    if not keep_ids:
        return pack_pieces(stored(pieces.drop("ids")), length)
    # The ids stay where they are while places are sought, and join them at the end.
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()))
    return pack_pieces(pieces.drop("ids"), length).join(pieces.select("_row", "ids"), "_row").drop("_row")
