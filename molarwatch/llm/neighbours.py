"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts that keep neighbours together,
and a small network learns to tell from a vector alone which parts its neighbours lie in.  It puts
every vector of the table into its likeliest part and sends every query to its several likeliest
ones, where all vectors are compared exactly.

Vectors and queries meet in blocks of bounded size, so a part of any size is spread over many tasks.
Of vectors that are equal in every component only as many are kept as one answer can hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.llm.common import hashed_sample, small_batches, stored

BLOCK = 1024
KEPT = 1 << 20  # answers that a task holds while it compares


def nearest_in_sample(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest rows of each row of unit vectors, itself left out."""
    k = min(k, len(x) - 1)
    out = np.empty((len(x), k), np.int64)
    for at in range(0, len(x), 512):
        near = x[at:at + 512] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at:at + 512] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(x: np.ndarray, nearest: np.ndarray, parts: int) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` (a power of two) of equal size.

    Each cut orders the nodes by a smooth function on the graph, found by averaging over neighbours
    until only the slowest variation is left, and halves them at its median."""
    part = np.zeros(len(x), np.int64)
    for _ in range(parts.bit_length() - 1):
        halves = 2 * part  # numbers of the next level, apart from those still being cut
        for p in range(part.max() + 1):
            mine = np.flatnonzero(part == p)
            own = np.zeros(len(x))
            centred = x[mine] - x[mine].mean(axis=0)
            own[mine] = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
            inside = part[nearest[mine]] == p
            for _ in range(30):
                around = (own[nearest[mine]] * inside).sum(axis=1) / np.maximum(inside.sum(axis=1), 1)
                value = 0.5 * own[mine] + 0.5 * around
                value -= value.mean()
                own[mine] = value / max(np.abs(value).max(), 1e-12)
            halves[mine[np.argsort(own[mine], kind="stable")[len(mine) // 2:]]] += 1
        part = halves
    return part


@dataclass
class Router:
    """A network of one hidden layer that gives a vector's probability for each part."""
    w1: np.ndarray
    w2: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w1[:-1] + self.w1[-1], 0) @ self.w2[:-1] + self.w2[-1]


def train_router(x: np.ndarray, targets: np.ndarray, hidden: int = 128, epochs: int = 30, seed: int = 0) -> Router:
    """Fit by Adam on cross entropy against ``targets``, each row a distribution over parts."""
    rng = np.random.default_rng(seed)
    shapes = [(x.shape[1] + 1, hidden), (hidden + 1, targets.shape[1])]
    w = [rng.normal(0, (2 / s[0]) ** 0.5, s) for s in shapes]
    m, v, t = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    one = np.ones((len(x), 1))
    x = np.hstack([x, one])
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            rows = order[at:at + 128]
            h = np.hstack([np.maximum(x[rows] @ w[0], 0), one[:len(rows)]])
            z = h @ w[1]
            p = np.exp(z - z.max(axis=1, keepdims=True))
            d = (p / p.sum(axis=1, keepdims=True) - targets[rows]) / len(rows)
            g = [x[rows].T @ ((d @ w[1][:-1].T) * (h[:, :-1] > 0)), h.T @ d]
            t += 1
            for i in (0, 1):
                m[i], v[i] = 0.9 * m[i] + 0.1 * g[i], 0.999 * v[i] + 0.001 * g[i] ** 2
                w[i] -= 0.003 * (m[i] / (1 - 0.9 ** t)) / (np.sqrt(v[i] / (1 - 0.999 ** t)) + 1e-8)
    return Router(*w)


def fit_router(sample: np.ndarray, parts: int, k: int = 10) -> Router:
    """Partition the neighbour graph of ``sample`` and learn the parts of each vector's neighbours."""
    x = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    if parts == 1 or len(x) <= parts:
        return Router(np.zeros((x.shape[1] + 1, 1)), np.zeros((2, 1)))
    nearest = nearest_in_sample(x, k)
    part = balanced_parts(x, nearest, parts)
    targets = np.zeros((len(x), parts))
    np.add.at(targets, (np.arange(len(x))[:, None], part[np.column_stack([np.arange(len(x)), nearest])]), 1)
    return train_router(x, targets / targets.sum(axis=1, keepdims=True))


def probes_for(router: Router, known: np.ndarray, asked: np.ndarray, k: int, recall: float) -> int:
    """How many parts a query must visit to meet the share ``recall`` of its neighbours: measured on
    vectors the router has not seen, whose ``k`` true neighbours in the sample are found exactly."""
    known, asked = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (known, asked))
    near = np.argsort(-(asked @ known.T), axis=1)[:, :k]
    home = router.scores(known).argmax(axis=1)[near]
    place = np.argsort(np.argsort(-router.scores(asked), axis=1, kind="stable"), axis=1)
    return int(np.quantile(np.take_along_axis(place, home, axis=1), recall, method="higher")) + 1


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` of the vectors that have a direction: not null, nor zero, nor with null or
    non-finite components.  Vectors of another length than most have no angle to them and are left out."""
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.filter("vec_id is not null and v is not null").filter(finite & F.exists("v", lambda c: c != 0))
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (size.n if size else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best of each query among ``found`` (query ids, vector ids, scores)."""
    query, vec, score = found
    order = np.lexsort((vec, -score, query))
    first = np.flatnonzero(np.diff(query[order], prepend=query[order][:1] - 1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return [column[order[rank < k]] for column in found]


def _blocks(rows: DataFrame, sizes: np.ndarray) -> DataFrame:
    """Rows (``part``, ``vec_id``, ``v``) as blocks of one part each, of at most ``BLOCK`` vectors.

    ``sizes`` says how many rows a part may have; a part of many blocks is cut by several tasks."""
    def cut(batches):
        for batch in batches:
            part, ids, v = batch["part"].to_numpy(), batch["vec_id"].to_numpy(), _matrix(batch["v"])
            edges = np.flatnonzero(np.diff(part, prepend=part[:1] - 1)).tolist() + [len(part)] if len(part) else []
            for a, b in zip(edges, edges[1:]):
                for at in range(a, b, BLOCK):
                    end = min(at + BLOCK, b)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(part[at])], pa.int32()), pa.array([ids[at:end].tobytes()], pa.binary()),
                         pa.array([v[at:end].tobytes()], pa.binary())], ["part", "ids", "vs"])
    tasks = F.array(*[F.lit(int(n) // (8 * BLOCK) + 1) for n in sizes])
    spread = F.pmod(F.xxhash64("vec_id"), tasks[F.col("part")])
    return rows.repartition("part", spread).sortWithinPartitions("part").mapInArrow(cut, "part int, ids binary, vs binary")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95, part_size: int = 1000,
                       max_sample: int = 8192, max_parts: int = 1024) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, both ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score``: nearest first by cosine in double precision, ties to
    the smaller ``vec_id``; a query's own ``vec_id`` is no answer to it.  The partition is learned on
    about ``max_sample`` vectors; there are about as many parts as keep each near ``part_size``
    vectors.  A query visits as many of its likeliest parts as met the share ``recall`` of neighbours
    on an eighth of the sample kept out of learning, and more until they hold ``k + 1`` vectors.

    Vectors without a direction take no part, repeated rows count once, and of rows that share only
    their id the smallest vector asks.  Empty tables give an empty result."""
    rows = stored(usable_vectors(vectors))
    # Equal vectors tie, so only the smallest ids among them can be in an answer.
    rank = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = stored(rows.withColumn("_copy", rank).filter(F.col("_copy") <= k + 1).select("vec_id", "v").distinct())
    count = distinct.count()
    sample = hashed_sample(distinct, max_sample, "vec_id", count).withColumn("_at", F.xxhash64("vec_id")).toPandas()
    sample = sample.sort_values(["_at", "vec_id"])["v"]
    parts = 1 << max(0, min(round(np.log2(max(count, 1) / part_size)), max_parts.bit_length() - 1))
    sample = np.array(sample.tolist(), float)
    aside = len(sample) // 8
    router = fit_router(sample[aside:], parts) if count else None
    probes = probes_for(router, sample[aside:], sample[:aside], k, recall) if parts > 1 else 1

    def scores(column: pa.Array) -> np.ndarray:
        x = _matrix(column)
        return router.scores(x / np.linalg.norm(x, axis=1, keepdims=True))

    def placed(batches):
        for batch in batches:
            best = scores(batch["v"]).argmax(axis=1) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([pa.array(best.astype(np.int32)), batch["vec_id"], batch["v"]], ["part", "vec_id", "v"])

    schema = "part int, vec_id long, v array<double>"
    indexed = stored(distinct.mapInArrow(placed, schema))
    sizes = np.zeros(parts, np.int64)
    for part, n in indexed.groupBy("part").count().collect():  # one row per part
        sizes[part] = n

    def routed(batches):
        for batch in small_batches(batches, (64 << 20) // parts):  # a query is copied to up to all parts
            if not len(batch):
                continue
            order = np.argsort(-scores(batch["v"]), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            row, col = np.nonzero((np.arange(order.shape[1]) < probes) | (before <= k))
            yield pa.RecordBatch.from_arrays([pa.array(order[row, col].astype(np.int32)), batch["vec_id"].take(pa.array(row)),
                                              batch["v"].take(pa.array(row))], ["part", "vec_id", "v"])

    asked = stored(rows.join(queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
                   .groupBy("vec_id").agg(F.min("v").alias("v")))
    visits = np.full(parts, asked.count())  # at most
    # Queries are few, but their copies for all parts are not: they must not be broadcast.
    pairs = _blocks(indexed, sizes).join(_blocks(asked.mapInArrow(routed, schema), visits).select(
        "part", F.col("ids").alias("q_ids"), F.col("vs").alias("q_vs")).hint("merge"), "part")

    def compared(batches):
        # A task keeps each query's best over all its blocks, and passes on what it has when that is much.
        best, waiting, n = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)], [], 0

        def merged():
            return best_of([np.concatenate(c) for c in zip(best, *waiting)], k)

        for batch in batches:
            for ids, vs, q_ids, q_vs in zip(*(batch[c].to_pylist() for c in ("ids", "vs", "q_ids", "q_vs"))):
                ids, q_ids = np.frombuffer(ids, np.int64), np.frombuffer(q_ids, np.int64)
                x, q = (np.frombuffer(b, float).reshape(len(i), -1) for b, i in ((vs, ids), (q_vs, q_ids)))
                x_norm, q_norm = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
                near = (q @ x.T) / q_norm[:, None] / x_norm
                near[q_ids[:, None] == ids] = -np.inf
                least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -2.0)
                # A product's last bits depend on its place in the matrix; near ties are measured alike.
                a, b = np.nonzero((near >= least[:, None] - 1e-12) & (near > -2))
                exact = (q[a] * x[b]).sum(axis=1) / (q_norm[a] * x_norm[b])
                waiting.append([q_ids[a], ids[b], exact])
                n += len(a)
                if n > KEPT:
                    best, waiting, n = merged(), [], 0
                    if len(best[0]) > KEPT:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query_id", "vec_id", "score"])
                        best = [c[:0] for c in best]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged()], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(compared, "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
