"""Streaming jobs over review submissions as they arrive.

* ``stream_scores`` validates and scores each submission against stored review history (a
  static table the job only reads), appending rows that are never revised.
* ``stream_risk_counts`` keeps a running count of submissions per risk level.
* ``stream_bursts`` counts submissions per UTC day of event time and flags days above a
  threshold learned from stored history, emitting each day once, after it closes.
* ``stream_posts`` keeps what the search for copy-paste campaigns needs of each submission.

Redeliveries are identical rows.  Scores are compared with the sink, so a submission is recognised
however late it comes again, and never lost if it first comes late.  Counts keep recent submissions as
state under a watermark, which bounds it however long the stream runs.  What a stream takes from stored reviews is computed
once before it starts, so no micro-batch scans them.  Every ``run_*`` function processes what is
available and stops; rerunning it with the same checkpoint continues where it left off, and the
file sinks' commit logs make each row appear once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molarwatch.functions import labels as L
from molarwatch.functions.text import normalise_text
from molarwatch.operators.moderation import (INCOMING_COLUMNS, join_accounts, reject_reason, reviewer_history,
                                             score_submissions)
from molarwatch.policy import DEFAULT_POLICY, Policy
from molarwatch.session import work_dir


def read_submissions(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of submission files (Parquet) under ``path``, a folder or a glob."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def deduplicated(stream: DataFrame, delay: str) -> DataFrame:
    """Drop redelivered submissions (identical rows) with state bounded by a watermark.  Submissions that
    arrive more than ``delay`` behind the newest one are dropped too."""
    return stream.withWatermark("received_at", delay).dropDuplicates(["submission_id", "received_at"])


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder now, so that micro-batches only read it."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stream_scores(stream: DataFrame, history_reviews: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every delivery scored, rejected ones kept with their reason, and when it was received.

    Stored history is joined so that no reviewer name, however frequent, gathers in one task.  Write
    the result with ``run_first_deliveries``, which leaves out what was delivered before."""
    hist = computed_once(reviewer_history(history_reviews, policy).select(
        "reviewer_name", F.col("reviewer_reviews").alias("_size"), F.col("repeat_low_rater").alias("_hist_repeat")))
    subs = join_accounts(stream.withColumn("reject_reason", reject_reason(policy)), hist, "_size", "submission_id")
    return score_submissions(subs, as_of, policy, keep=("received_at",)).select(*INCOMING_COLUMNS, "received_at")


def risk_level_or_unknown(policy: Policy = DEFAULT_POLICY):
    return F.coalesce(L.risk_level("label", policy), F.lit("Unknown"))


def stream_risk_counts(stream: DataFrame, delay: str = "7 days", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Running number of distinct submissions per risk level ('Unknown' for other labels)."""
    return deduplicated(stream, delay).groupBy(risk_level_or_unknown(policy).alias("risk_level")) \
        .agg(F.count(F.lit(1)).alias("submissions"))


def stream_posts(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Each submission once, with its normalised text, as ``copy_campaigns`` reads them.  Submissions over
    ``lateness`` of event time behind the newest one are dropped, which bounds the state."""
    once = stream.withWatermark("event_time", lateness).dropDuplicates(["submission_id", "event_time"])
    return once.select("submission_id", "event_time", "reviewer_name", normalise_text("review_text").alias("normalised"))


def burst_threshold(history_reviews: DataFrame, sigma: float = 2.0) -> DataFrame:
    """One row, computed now: mean + sigma x sample sd of daily review counts over days with reviews."""
    daily = history_reviews.filter(F.col("review_date").isNotNull()).groupBy("review_date").agg(
        F.count(F.lit(1)).alias("_n"))
    return computed_once(daily.agg((F.avg("_n") + F.lit(sigma) * F.stddev_samp("_n")).alias("threshold")))


def daily_submissions(subs: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Distinct submissions per UTC day of event time, closed by an event-time watermark."""
    dedup = subs.withWatermark("event_time", lateness).dropDuplicates(["submission_id", "event_time"])
    per = dedup.groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("submissions"))
    return per.select(F.to_date(F.col("window.start")).alias("day"), "submissions")


def stream_bursts(stream: DataFrame, threshold: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Each closed day's submissions against the historical threshold (append mode)."""
    return flag_days(daily_submissions(stream, lateness), threshold)


def flag_days(days: DataFrame, threshold: DataFrame) -> DataFrame:
    return days.crossJoin(F.broadcast(threshold)).select(
        "day", "submissions", "threshold", (F.col("submissions") > F.col("threshold")).alias("burst"))


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_to_files(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append"):
    """Process what is available into a Parquet file sink and stop."""
    return _run(stream.writeStream.format("parquet").outputMode(mode).option("path", sink), checkpoint)


def run_first_deliveries(stream: DataFrame, sink: str, checkpoint: str):
    """Process what is available, appending rows whose ``submission_id`` is not in ``sink`` yet.

    A redelivery was received when the first delivery was, so each micro-batch is compared only with
    the days it holds itself.  A retried micro-batch ignores and replaces its own earlier output, so
    every submission appears once.  ``first_deliveries`` reads the result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().withColumn("received_day", F.to_date("received_at")).persist()
        days = [r.received_day for r in batch.select("received_day").distinct().collect()]
        before = _sink(batch.sparkSession, sink, stream.schema).filter(F.col("received_day").isin(days) & (F.col("batch") != batch_id))
        fresh = batch.join(before.select("submission_id"), "submission_id", "left_anti")
        fresh.write.mode("overwrite").partitionBy("received_day").parquet(f"{sink}/batch={batch_id}")
        batch.unpersist()

    # An empty batch, so that there is a folder to compare the first one with.
    none = stream.sparkSession.createDataFrame([], stream.schema).withColumn("received_day", F.to_date("received_at"))
    none.write.mode("ignore").partitionBy("received_day").parquet(f"{sink}/batch=-1")
    return _run(stream.writeStream.foreachBatch(write), checkpoint)


def _sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    folders = [T.StructField("batch", T.LongType()), T.StructField("received_day", T.DateType())]
    return spark.read.schema(T.StructType([*schema.fields, *folders])).parquet(sink)


def first_deliveries(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows written by ``run_first_deliveries``; ``schema`` is that of its stream."""
    return _sink(spark, sink, schema).drop("batch", "received_day")


def run_complete_to_table(stream: DataFrame, sink: str, checkpoint: str):
    """Process what is available, keeping the complete result of the newest micro-batch in ``sink``.

    Two folders take turns: while one is replaced, the other still holds the result before it.  The
    result is small and written as one file, which appears whole or not at all.  ``latest_complete``
    reads the newest."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).coalesce(1).write.mode("overwrite").parquet(f"{sink}/turn={batch_id % 2}")
    return _run(stream.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def latest_complete(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete result written by ``run_complete_to_table``."""
    df = spark.read.parquet(sink).drop("turn")
    last = df.agg(F.max("batch").alias("_b"))
    return df.join(F.broadcast(last), F.col("batch") == F.col("_b")).drop("batch", "_b")


def close_remaining_days(spark: SparkSession, batch_submissions: DataFrame, sink: str,
                         threshold: DataFrame, closing: str) -> None:
    """At the end of a bounded input, write the days the watermark has not yet closed.

    Only days after the last day already in the stream's sink are written (to ``closing``, beside
    the sink, whose own commit log lists only the stream's files), computed in batch with the
    same de-duplication and count, so no emitted day is revised.  Use it only when no more input
    will arrive; a running stream closes those days itself.
    """
    try:
        emitted = spark.read.parquet(sink)
        last = emitted.agg(F.max("day").alias("_last"))
    except AnalysisException as missing:  # no day has closed yet
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        last = spark.createDataFrame([(None,)], "_last date")
    days = batch_submissions.dropDuplicates(["submission_id", "event_time"]).groupBy(
        F.to_date(F.window("event_time", "1 day").start).alias("day")).agg(F.count(F.lit(1)).alias("submissions"))
    rest = days.crossJoin(F.broadcast(last)).filter(F.col("_last").isNull() | (F.col("day") > F.col("_last"))) \
        .select("day", "submissions")
    flag_days(rest, threshold).write.mode("errorifexists").parquet(closing)
