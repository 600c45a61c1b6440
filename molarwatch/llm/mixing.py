"""Mixing sources to target weights along a low-discrepancy schedule.

Every source gets a share of the corpus by its weight, up to a largest number of passes over it.
Its documents, in a shuffled order that repeats, are cut into blocks of equally many words.  The
fractional parts of multiples of the golden ratio, which fill the unit interval evenly at every
length, are mapped through the sources' cumulative shares: point i names the source that slot i
draws its next block from.  So any stretch of the mixture holds the sources near their weights.

Everything is DataFrame functions.  Running totals over a source of any size are summed within
range partitions and offset by the totals of the partitions before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.llm.common import WORD, numbered, stored
from molarwatch.operators.numbering import positions

GOLDEN = (5 ** 0.5 - 1) / 2


def source_targets(sizes: DataFrame, weights: list[int], passes: int) -> DataFrame:
    """``source, source_size`` with each source's ``target``: its share by weight of all words, but
    at most ``passes`` times its size; what exceeds that goes to the others by weight.

    Weights repeat over the sources by code point, null last.  With sources ordered by the level at
    which they reach their limit, those before some point are full and the rest share by weight, so
    running sums give the level at which the shares add up.  One row per source."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    index = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    limit = F.lit(passes).cast("double") * F.col("source_size")
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), index + 1).cast("double"))
    rows = rows.withColumn("_limit", limit).withColumn("_full_at", F.col("_limit") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("_level", level)
    # The level of the first source that does not reach its limit holds for all after it.
    found = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", F.col("source").isNull(), "source", "_level"))).over(everything)
    return rows.withColumn("target", F.least("_limit", F.coalesce(found["_level"], F.col("_level")) * F.col("weight"))).select(
        "source", "source_size", "target")


def running_starts(df: DataFrame, group: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before, in ``order`` within each ``group``.

    Rows are range partitioned, so a group of any size is spread over many tasks; only one total per
    partition and group is summed across them."""
    keys = [F.col(group).asc_nulls_last(), *order]
    tagged = stored(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
    totals = tagged.groupBy("_part", group).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_part").alias("_p"), F.col(group).alias("_g"), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = tagged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return rows.join(offsets, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g"))).select(
        *df.columns, (F.col("_before") + F.col("_inside")).cast("long").alias(name))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), passes: int = 3, block_words: int = 8192,
                seed: int = 7, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The mixture of ``docs`` (``doc_id``, ``text``, ``source``) and the sizes behind it.

    Returns (draws, sized).  A row of ``draws`` is the part of a document that one slot takes:
    ``slot, source_no, row_id, doc_id, first_word, words``; ordered by ``slot`` they are the mixture.
    ``sized`` has a row per document: ``row_id, doc_id, source_no, size, source_size, target``, and
    the columns of ``docs`` named in ``keep``.

    A source takes its target, rounded down to whole words, so no document is taken more than
    ``passes`` times.  Null texts have no words and are never drawn; a null source is a source of
    its own.  Repeated rows are documents of their own, told apart by ``row_id``.  The result
    depends on the rows and ``seed`` alone, not on partitioning."""
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                          F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *keep)
    counted = stored(counted)
    targets = source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), passes)
    by_number = stored(targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    known = counted.join(by_number.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("source", "_s")
    shuffled = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    sized = stored(running_starts(known, "source_no", shuffled, "size", "_at")
                   .withColumn("row_id", F.monotonically_increasing_id()))

    # Words [_at, _at + size) of its source's stream are the document's; pass p repeats them p sizes on.
    quota = F.floor("target").cast("long")
    drawn = (sized.filter("size > 0")
             .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
             .withColumn("_from", F.col("_at") + F.col("_pass") * F.col("source_size"))
             .withColumn("_to", F.least(F.col("_from") + F.col("size"), quota)).filter("_from < _to"))
    width = F.lit(block_words)
    parts = (drawn.withColumn("_block", F.explode(F.sequence(F.expr(f"_from div {block_words}"), F.expr(f"(_to - 1) div {block_words}"))))
             .withColumn("_a", F.greatest("_from", F.col("_block") * width))
             .withColumn("_b", F.least("_to", (F.col("_block") + 1) * width))
             .select("source_no", "_block", "row_id", "doc_id", (F.col("_a") - F.col("_from")).alias("first_word"),
                     (F.col("_b") - F.col("_a")).alias("words")))
    return parts.join(block_slots(by_number, block_words), ["source_no", "_block"]).select(
        "slot", "source_no", "row_id", "doc_id", "first_word", "words"), sized


def block_slots(targets: DataFrame, block_words: int) -> DataFrame:
    """``source_no, _block, slot``: the slots of the schedule, each with the block that its source draws.

    A source's n-th slot draws its n-th block; a block without a slot is not drawn.  A source leaves the
    schedule once it has reached its target.  The points have no gap as wide as two parts in their
    number, so a schedule of three slots for each block has room for all that any source needs."""
    spark = targets.sparkSession
    blocks = F.ceil(F.floor("target") / block_words).cast("long")
    shares = targets.select("source_no", blocks.alias("_blocks")).filter("_blocks > 0")
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    total = int(shares.agg(F.coalesce(F.sum("_blocks"), F.lit(0))).first()[0])
    edges = shares.withColumn("_hi", F.sum("_blocks").over(upto) / F.lit(float(max(total, 1)))).withColumn(
        "_lo", F.col("_hi") - F.col("_blocks") / F.lit(float(max(total, 1))))
    turn = F.col("id").cast("double") * F.lit(GOLDEN)
    slots = spark.range(3 * total).select(F.col("id").alias("slot"), (turn - F.floor(turn)).alias("_point"))
    placed = slots.join(F.broadcast(edges), (F.col("_point") >= F.col("_lo")) & (F.col("_point") < F.col("_hi"))).select("slot", "source_no", "_blocks")
    drawn = positions(placed, [F.col("slot").asc()], "_block", ["source_no"]).withColumn("_block", F.col("_block") - 1)
    return drawn.filter(F.col("_block") < F.col("_blocks")).drop("_blocks")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), passes: int = 3) -> DataFrame:
    """``docs`` as the mixture takes them: each document as often as its words are drawn, rounded to
    whole documents, so up to ``passes`` times or not at all.

    All columns are kept.  Each row is drawn by itself, whether or not it has an id of its own."""
    rows = numbered(docs)
    draws, sized = mix_sources(rows.select("row.doc_id", "row.text", "row.source", "number"), weights, passes, keep=("number",))
    taken = draws.groupBy("row_id").agg(F.sum("words").alias("taken"))
    copies = sized.join(taken, "row_id").select("number", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return (rows.join(copies.filter("copies > 0"), "number")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
