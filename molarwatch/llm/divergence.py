"""How far the sources of each language differ in their words, and which words set them apart.

A word's share of a source is smoothed and held in whole billionths, so every figure is exact and
does not depend on how the corpus is dealt to tasks.  The distance between two shares p and q is
(p - q)^2 / (p + q), rounded down: summed over all words it compares two sources, and alone it tells
how much a single word marks a source against its whole language.

That distance grows with a word's count in the source and shrinks with its count in the language.
So a word can only be among a source's top k if fewer than k others dominate it, that is, have no
smaller count in the source, no larger one in the language, and stand earlier in byte order.  Each
task keeps this skyband of its own words per source; the skybands are merged into one by the same
rule, and only what is left is ranked by exact distance.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.llm.common import stored

HELD_TERMS = 200_000  # counts that a task gathers before it passes them on
CELLS = 1 << 21  # counts compared at once

# Bytes of ASCII letters, lower-cased, and of all other characters; anything else parts two terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def counted_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents with it, added up
    within tasks only.  ``docs`` has ``lang``, ``source`` and ``text`` without nulls."""
    def counted(batches):
        seen, within = defaultdict(Counter), defaultdict(Counter)

        def rows():
            for (lang, source), terms in seen.items():
                size = len(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                     pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()),
                     pa.array(map(within[lang, source].__getitem__, terms), pa.int64())], ["lang", "source", "term", "n", "docs"])
            seen.clear()
            within.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                words = text.as_py().encode().translate(TERM_BYTES).split()
                terms = seen[lang, source]
                held -= len(terms)
                terms.update(words)
                within[lang, source].update(set(words))
                held += len(terms)
                if held > HELD_TERMS:
                    yield from rows()
                    held = 0
        yield from rows()
    return docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """``1 + floor(10^9 (count + 2) / (total + 2 vocabulary))``, exact up to 9 * 10^13 words.

    The factor is applied in two steps, as in long division, to stay within 64 bits."""
    base = total + 2 * vocabulary
    high = (counts + 2) * 10_000
    return 1 + high // base * 100_000 + high % base * 100_000 // base


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def skyband(group: np.ndarray, lang: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Which rows fewer than ``k`` others dominate by a ``group`` count as high, a ``lang`` count as
    low and an earlier ``place``; places are distinct.  Returns row numbers."""
    order = np.lexsort((place, lang, -group))
    kept = order[:0]
    for at in range(0, len(order), 256):
        part = order[at:at + 256]
        over = lambda a, b: (lang[a][None, :] <= lang[b][:, None]) & (place[a][None, :] < place[b][:, None])
        part = part[over(kept, part).sum(axis=1) < k]
        inside = np.tril(over(part, part), -1).sum(axis=1)  # of equal or higher group count only those before
        kept = np.concatenate([kept, part[over(kept, part).sum(axis=1) + inside < k]])
    return kept


class Band:
    """The skyband of one source, fed with rows in byte order of their terms."""

    def __init__(self, k: int):
        self.k, self.rows = k, [np.empty(0, np.int64)] * 3 + [np.empty(0, object)]

    def add(self, group: np.ndarray, lang: np.ndarray, value: np.ndarray, terms: np.ndarray) -> None:
        rows = [np.concatenate(pair) for pair in zip(self.rows, (group, lang, value, terms))]
        keep = np.sort(skyband(rows[0], rows[1], np.arange(len(rows[0])), self.k))
        self.rows = [c[keep] for c in rows]


BAND_SQL = "lang string, source string, item string, value long, n long, n_lang long"


def _band_rows(lang: str, source: str, band: Band) -> pa.RecordBatch:
    n, n_lang, value, terms = band.rows
    return _rows(lang, source, terms, value, n, n_lang)


def _rows(lang, source, items, value, n, n_lang) -> pa.RecordBatch:
    size = len(items)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(items, pa.string()),
         *(pa.array(c, pa.int64()) for c in (value, n, n_lang))], ["lang", "source", "item", "value", "n", "n_lang"])


def compared_terms(kept: DataFrame, profiles: dict[str, tuple[list[str], np.ndarray, int]], k: int) -> DataFrame:
    """Each task's sums of distances between sources, and its skyband of terms of every source.

    ``kept`` has ``lang, term, n_lang, sources`` (source and count), all of a term in one row.
    ``profiles`` gives each language's sources, their numbers of words and its number of terms.  In
    the result, sums of distances have a null ``n``."""
    def compared(batches):
        lang, sums, bands = None, None, []

        def finished():
            if lang is not None:
                names = profiles[lang][0]
                for i, source in enumerate(names):
                    yield _rows(lang, source, names, sums[i], [None] * len(names), [None] * len(names))
                    yield _band_rows(lang, source, bands[i])

        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            edges = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1).tolist(), len(langs)]
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                if langs[start] != lang:
                    yield from finished()
                    lang = langs[start]
                    names, totals, vocabulary = profiles[lang]
                    number = {name: i for i, name in enumerate(names)}
                    sums, bands = np.zeros((len(names),) * 2, np.int64), [Band(k) for _ in names]
                step = max(CELLS // len(names), 1)
                for at in range(start, end, step):
                    part = batch.slice(at, min(step, end - at))
                    terms, n_lang = np.array(part["term"].to_pylist(), object), part["n_lang"].to_numpy()
                    counts = np.zeros((len(names), len(terms)), np.int64)
                    found = part["sources"]
                    of = np.repeat(np.arange(len(terms)), found.value_lengths().to_numpy())
                    source, n = found.flatten().flatten()
                    counts[[number[s] for s in source.to_pylist()], of] = n.to_numpy()
                    own = shares(counts, totals[:, None], vocabulary)
                    common = shares(n_lang, totals.sum(), vocabulary)
                    for i in range(len(names)):
                        sums[i, i + 1:] += distance(own[i], own[i + 1:]).sum(axis=1)
                        sums[i + 1:, i] = sums[i, i + 1:]
                        marks = np.flatnonzero((counts[i] > 0) & (own[i] > common))
                        bands[i].add(counts[i, marks], n_lang[marks], distance(own[i, marks], common[marks]), terms[marks])
        yield from finished()
    return kept.sortWithinPartitions("lang", "term").mapInArrow(compared, BAND_SQL)


def merged_bands(bands: DataFrame, k: int) -> DataFrame:
    """One skyband per source from those of all tasks."""
    def merged(batches):
        of, band = None, None
        for batch in batches:
            keys = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist()))
            columns = [batch[c].to_numpy() for c in ("n", "n_lang", "value")] + [np.array(batch["item"].to_pylist(), object)]
            edges = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]] + [len(keys)]
            for start, end in zip(edges[:-1], edges[1:]):
                if keys[start] != of:
                    if of is not None:
                        yield _band_rows(*of, band)
                    of, band = keys[start], Band(k)
                band.add(*(c[start:end] for c in columns))
        if of is not None:
            yield _band_rows(*of, band)
    return bands.repartition("lang", "source").sortWithinPartitions("lang", "source", "item").mapInArrow(merged, BAND_SQL)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every pair of language and source in ``docs``
    (``text``, ``lang``, ``source``).

    Part ``pair`` ranks the other sources of the language by their distance; part ``term`` lists up to
    ``top`` terms that the source uses more than its language does.  Terms are runs of letters, ASCII
    ones lower-cased, that are in ``least_docs`` documents of the language or more.  Ranks go by
    falling ``value``, then by the item's bytes.

    A null text, language or source counts as empty; repeated rows count each time.  Sources without
    terms take part, and in a language without terms all distances are 0.  The table of sources is
    held by every task: it is small wherever the report is, which has a row for each pair of them."""
    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    of_source = (counted_terms(plain).repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = stored(of_source.groupBy("lang", "term")
                  .agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
                  .filter(F.col("docs") >= least_docs).drop("docs"))
    groups = stored(plain.select("lang", "source").distinct())
    sizes = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    held = groups.join(sizes, ["lang", "source"], "left").join(terms, "lang").orderBy("lang", "source").collect()
    of_lang = defaultdict(list)
    for row in held:
        of_lang[row.lang].append(row)
    profiles = {lang: ([r.source for r in rows], np.array([r.total or 0 for r in rows], np.int64), rows[0].terms)
                for lang, rows in of_lang.items()}

    found = stored(compared_terms(kept, profiles, top))
    distances = found.filter("n is null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").filter("source <> item")
    pairs = others.join(distances, ["lang", "source", "item"], "left").withColumn("part", F.lit("pair"))
    words = merged_bands(found.filter("n is not null"), top).withColumn("part", F.lit("term"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.col("item"))
    columns = ["lang", "source", "part", "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")]
    return (pairs.select(*columns).withColumn("rank", F.row_number().over(by_value))
            .unionByName(words.select(*columns).withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top)))
