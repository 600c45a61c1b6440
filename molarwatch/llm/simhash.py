"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Copies share a fingerprint, so links are sought between distinct fingerprints only.  The 64 bits
are cut into ``distance + 2`` blocks; two fingerprints within ``distance`` bits agree on at least
two of them, so each pair of blocks deals the fingerprints into shards that keep every link inside
one.  A shard is searched through a BK-tree, whose children are keyed by their Hamming distance to
the parent: a search follows only edges within the radius.  A shard of more than ``shard_size``
fingerprints is dealt again by its other bits, which leaves 2^16 possible ones at most.

Trees travel to their shard's task by shuffle, since all of them together grow with the corpus.
Each shard reports one link per fingerprint, to the first of its group, not all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molarwatch.llm.common import numbered, stored, texts_of
from molarwatch.llm.components import connected_components

HASH_SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a whole text: a bit is set if it is in over half of the shingles'
    XXH64 hashes.  A text of fewer words is one shingle; one without words has fingerprint zero."""
    words = text.encode().lower().split()  # bytes: lower-cases A-Z, splits at ASCII white space
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = np.concatenate([[0], ends])[:len(last)]
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], HASH_SEED) for a, b in zip(first.tolist(), last.tolist())],
                         np.uint64, len(last))
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fp``: each document's fingerprint as a signed 64-bit integer."""
    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fp"])
    return texts_of(docs).mapInArrow(hashed, "doc_id long, fp long")


class BKTree:
    """A tree of integers; each child hangs on the edge of its Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (d := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][d]
        node[1][d] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        """All values at most ``radius`` bits from ``value``."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            here, children = todo.pop()
            d = (here ^ value).bit_count()
            if d <= radius:
                found.append(here)
            todo += [c for edge, c in children.items() if d - radius <= edge <= d + radius]
        return found


def shard_links(nodes: dict[int, int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the nodes of a shard just as all its pairs within ``radius`` would.
    ``nodes`` maps a fingerprint to its node."""
    tree, root = BKTree(), {}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for value in nodes:
        root[value] = value
        for other in tree.within(value, radius):
            root[top(other)] = top(value)
        tree.add(value)
    return [(nodes[x], nodes[t]) for x in nodes if (t := top(x)) != x]


def block_pairs(mask: int, blocks: int) -> list[int]:
    """``mask`` extended by each pair of ``blocks`` equal parts of the bits outside it."""
    free = [b for b in range(64) if not mask >> b & 1]
    parts = [sum(1 << int(b) for b in part) for part in np.array_split(free, blocks)]
    return [mask | a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _dealt(fps: DataFrame, masks: Column) -> DataFrame:
    """A row for each mask, with the fingerprint's bits under it as the shard's key."""
    return fps.withColumn("mask", F.explode(masks)).withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))


def fingerprint_links(fps: DataFrame, distance: int, shard_size: int = 1000) -> DataFrame:
    """``a, b``: links between nodes of ``fps`` (distinct ``fp``, ``node``) within ``distance`` bits."""
    first = block_pairs(0, distance + 2)
    finer = {m: block_pairs(m, distance + 2) for m in first}
    dealt = _dealt(fps, F.array(*[F.lit(_signed(m)) for m in first]))
    sizes = dealt.groupBy("mask", "key").agg(F.count("*").alias("_n")).filter("_n > 1")
    shards = dealt.join(sizes, ["mask", "key"])
    by_mask = F.create_map(*[x for m in first for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(f)) for f in finer[m]]))])
    own = F.array("mask")
    shards = _dealt(shards.withColumn("_masks", F.when(F.col("_n") > shard_size, by_mask[F.col("mask")]).otherwise(own))
                    .select("fp", "node", "_masks"), F.col("_masks")).drop("_masks")

    def linked(batches):
        shard, nodes = None, {}

        def links():
            pairs = shard_links(nodes, distance) if len(nodes) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for mask, key, fp, node in zip(*(batch[c].to_pylist() for c in ("mask", "key", "fp", "node"))):
                if (mask, key) != shard:
                    if len(nodes) > 1:
                        yield links()
                    shard, nodes = (mask, key), {}
                nodes[fp & (2 ** 64 - 1)] = node
        yield links()

    return (shards.select("mask", "key", "fp", "node").repartition("mask", "key")
            .sortWithinPartitions("mask", "key", "fp").mapInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, shard_size: int = 1000) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``distance`` bits, the document's own included.  A null or empty text has fingerprint zero and is
    linked like any other.  Repeated rows each get their row; a document without an id takes part
    with its text's fingerprint and gets the component of the others that have it."""
    prints = stored(fingerprints(docs, shingle))
    fps = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).filter("node is not null")
    fps = stored(fps)
    components = connected_components(fingerprint_links(fps, distance, shard_size))
    of = fps.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns are kept.  Rows are told apart by a number of their own, so exactly one row of a group
    stays even if ids repeat or are missing; a row without an id stays only if no other has one."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), shingle, distance)
    place = F.struct(F.col("row.doc_id").isNull().alias("last"), F.col("row.doc_id").alias("id"), F.col("number").alias("number"))
    stay = (rows.select("number", place.alias("place")).join(groups.select(F.col("doc_id").alias("number"), "component_id"), "number")
            .groupBy("component_id").agg(F.min("place").alias("first")).select("first.number"))
    return rows.join(stay, "number", "left_semi").select("row.*")
