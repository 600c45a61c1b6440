"""Distributed positions 1..n in a total order, overall or within low-cardinality groups.

A window without ``partitionBy`` moves every row to one task.  Instead the rows are range
partitioned on the sort keys and sorted within each partition; each row's index inside its
partition comes from ``monotonically_increasing_id``.  The tagged rows are checkpointed to the
session's checkpoint folder, so the partition index and row index are stored values that every
later branch (and every retried task) sees identically.  A small table of per-partition (and
per-group) counts is prefix-summed and broadcast back as offsets.  The offset table has at most
partitions x groups rows, so its broadcast is bounded by the plan, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molarwatch.session import work_dir

_PID, _MID, _IDX = "_np_pid", "_np_mid", "_np_idx"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    groups: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in the order ``order`` (within each combination of ``groups``).

    ``order`` must be a total order (end it with a unique key) so positions are reproducible
    when a task is retried.  ``groups`` must have few distinct values (labels, treatments).
    """
    groups = groups or []
    keys = [F.col(g).asc_nulls_first() for g in groups] + order
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (
        ranged.withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_IDX, F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33))
        .drop(_MID)
    )
    work_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    gcols = [f"_np_g{i}" for i in range(len(groups))]
    counts = tagged.groupBy(_PID, *[F.col(g).alias(a) for g, a in zip(groups, gcols)]).agg(
        F.count(F.lit(1)).alias("_np_n"))
    # Rows of a group that sit in earlier partitions, and rows of earlier groups in the same
    # partition (a partition is sorted by group first, so its groups are contiguous).
    in_group = Window.partitionBy(*[F.col(a) for a in gcols]).orderBy(F.col(_PID)) if groups \
        else Window.orderBy(F.col(_PID))
    before = in_group.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_np_off", F.coalesce(F.sum("_np_n").over(before), F.lit(0)))
    if groups:
        in_part = Window.partitionBy(F.col(_PID)).orderBy(*[F.col(a).asc_nulls_first() for a in gcols])
        offsets = offsets.withColumn(
            "_np_first",
            F.coalesce(F.sum("_np_n").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    else:
        offsets = offsets.withColumn("_np_first", F.lit(0).cast("long"))
    offsets = offsets.drop("_np_n").withColumnRenamed(_PID, "_np_opid")
    cond = [F.col(_PID) == F.col("_np_opid")] + [F.col(g).eqNullSafe(F.col(a)) for g, a in zip(groups, gcols)]
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    pos = (F.col("_np_off") + F.col(_IDX) - F.col("_np_first") + F.lit(1)).cast("bigint")
    return joined.select(*df.columns, pos.alias(name))
