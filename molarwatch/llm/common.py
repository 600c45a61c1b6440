"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molarwatch.session import work_dir

# White space that separates words: space, tab, newline, vertical tab, form feed, carriage return.
# ``bytes.split()`` splits on the same six characters.
WORD = r"[^\x20\x09-\x0D]+"

# Whether Spark removes an execution's shuffle files when it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, so other columns of any name cannot clash; null text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table under the shared checkpoint folder, for results that several
    steps read: a lost executor costs no recomputation, and each step reads only its columns.

    The write's shuffle files go as soon as it is done.  Otherwise they would fill disks until the driver
    next collects garbage."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, "step")
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, size: int, key: str = "doc_id", rows: int | None = None) -> DataFrame:
    """About ``size`` rows of ``df``, the same on every run: those whose ``key`` has a hash below a bound
    that follows from the number of ``rows`` (counted here if not given).

    Rows are chosen where they lie, so the result's size does not depend on the number of partitions.
    It stays within a few hundredths of ``size``, unless many rows share a key; smaller tables are kept whole."""
    rows = df.count() if rows is None else rows
    if rows <= size:
        return df
    return df.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(size / rows * (1 << 30)))


def small_batches(batches, size: int = 4 << 20):
    """Arrow batches cut into slices of about ``size`` bytes, which bounds what a task makes of them at once."""
    for batch in batches:
        step = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def numbered(docs: DataFrame) -> DataFrame:
    """``number, row``: every row of ``docs`` whole, under a number of its own that is stored with it."""
    return stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared work folder that no other run uses."""
    return f"{work_dir(spark)}/{name}-{os.urandom(8).hex()}"


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
