"""Streams equal their batch twins, and rerunning a stream with its checkpoint adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from molarwatch.operators import moderation as M
from molarwatch.streaming import jobs as H

AS_OF = dt.date(2026, 1, 1)
SUBMISSIONS = ("submission_id bigint, event_time timestamp, received_at timestamp, reviewer_name string, "
               "rating int, review_date string, label string, review_text string")
REVIEWS = "review_id bigint, reviewer_name string, rating int, review_date date, review_text string, label string"


def _submissions(spark):
    rows = []
    for i in range(60):
        t = dt.datetime(2025, 7, 1 + i % 5, 8 + i % 9)
        rows.append((i, t, t + dt.timedelta(minutes=3), ["ann", "bob", "", None][i % 4], [1, 3, 5, 9, None][i % 5],
                     "2025-07-0%d" % (1 + i % 5) if i % 7 else "2025-02-30",
                     ["Treatment", "Staff", "Positive", "Billing", "Neutral"][i % 5], f"text {i}" if i % 11 else " "))
    rows += rows[:6]  # redelivered submissions: identical rows
    return spark.createDataFrame(rows, SUBMISSIONS)


def _history(spark):
    d = dt.date(2025, 6, 1)
    return spark.createDataFrame([(1, "ann", 1, d, "bad", "Treatment"), (2, "ann", 2, d, "worse", "Staff"),
                                  (3, "bob", 5, d, "good", "Positive")], REVIEWS)


def _stream(spark, subs):
    folder = tempfile.mkdtemp(prefix="subs-", dir="/tmp")
    # Files arrive in arrival order, as a live feed delivers them.
    cut = dt.datetime(2025, 7, 3)
    for part, cond in enumerate([subs.received_at < cut, subs.received_at >= cut]):
        subs.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")
    return H.read_submissions(spark, f"{folder}/part=*", subs.schema, max_files_per_trigger=1)


def test_stream_scores_equal_batch_and_resume_without_repeats(spark):
    subs = _submissions(spark)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream = H.stream_scores(_stream(spark, subs), _history(spark), AS_OF)
    H.run_first_deliveries(stream, f"{work}/sink", f"{work}/ckpt")
    written = lambda: H.first_deliveries(spark, f"{work}/sink", stream.schema).select(*M.INCOMING_COLUMNS)
    first = sorted(tuple(r) for r in written().collect())
    batch = sorted(tuple(r) for r in M.score_incoming(subs, _history(spark), AS_OF).select(*M.INCOMING_COLUMNS).collect())
    assert first == batch
    assert len(first) == 60
    # Rerunning with the same checkpoint finds nothing new.
    H.run_first_deliveries(H.stream_scores(_stream(spark, subs), _history(spark), AS_OF), f"{work}/sink", f"{work}/ckpt")
    assert written().count() == 60
    # A stream that starts anew over the same deliveries adds nothing either.
    H.run_first_deliveries(H.stream_scores(_stream(spark, subs), _history(spark), AS_OF), f"{work}/sink", f"{work}/ckpt2")
    assert written().count() == 60


def test_late_submissions_and_late_redeliveries_appear_once(spark):
    row = lambda i, received: (i, received, received, "ann", 3, "2025-07-01", "Staff", f"text {i}")
    day = dt.datetime(2025, 7, 9, 12)
    late, early = row(2, day - dt.timedelta(days=5)), row(1, day - dt.timedelta(days=6))
    folder = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    for part, delivered in enumerate([[early], [row(3, day)], [late, early], [late, row(4, day)], [row(3, day)]]):
        spark.createDataFrame(delivered, SUBMISSIONS).coalesce(1).write.parquet(f"{folder}/in/part={part}")
        stream = H.stream_scores(H.read_submissions(spark, f"{folder}/in/part=*", spark.createDataFrame([], SUBMISSIONS).schema), _history(spark), AS_OF)
        H.run_first_deliveries(stream, f"{folder}/sink", f"{folder}/ckpt")
    assert sorted(r.submission_id for r in H.first_deliveries(spark, f"{folder}/sink", stream.schema).collect()) == [1, 2, 3, 4]


def test_stream_risk_counts_equal_batch(spark):
    subs = _submissions(spark)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    H.run_complete_to_table(H.stream_risk_counts(_stream(spark, subs)), f"{work}/table", f"{work}/ckpt")
    got = {r.risk_level: r.submissions for r in H.latest_complete(spark, f"{work}/table").collect()}
    expected: dict = {}
    for r in subs.distinct().collect():
        level = {"Treatment": "High Risk", "Staff": "Needs Review", "Positive": "Safe", "Neutral": "Safe"}.get(r.label, "Unknown")
        expected[level] = expected.get(level, 0) + 1
    assert got == expected


def test_current_counts_take_two_folders_however_many_batches(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for part in range(5):
        t = dt.datetime(2025, 7, 1 + part)
        rows = [(10 * part + i, t, t, "ann", 3, "2025-07-01", "Staff", "x") for i in range(part + 1)]
        spark.createDataFrame(rows, SUBMISSIONS).coalesce(1).write.parquet(f"{work}/in/part={part}")
        stream = H.read_submissions(spark, f"{work}/in/part=*", spark.createDataFrame([], SUBMISSIONS).schema)
        H.run_complete_to_table(H.stream_risk_counts(stream), f"{work}/table", f"{work}/ckpt")
        assert [tuple(r) for r in H.latest_complete(spark, f"{work}/table").collect()] == [("Needs Review", (part + 1) * (part + 2) // 2)]
    assert sorted(f for f in os.listdir(f"{work}/table") if not f.startswith((".", "_"))) == ["turn=0", "turn=1"]


def test_stream_bursts_emit_each_day_once_across_a_restart(spark):
    per_day = [1, 1, 5, 1, 2, 1, 1, 1, 3, 1]
    rows = [(100 * d + i, dt.datetime(2025, 7, 1 + d, 10)) for d, n in enumerate(per_day) for i in range(n)]
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    schema = "submission_id bigint, event_time timestamp"
    threshold = spark.createDataFrame([(2.0,)], "threshold double")

    def deliver(part, delivered):
        spark.createDataFrame(delivered, schema).coalesce(1).write.parquet(f"{work}/in/part={part}")
        stream = H.read_submissions(spark, f"{work}/in/part=*", schema, max_files_per_trigger=1)
        H.run_to_files(H.stream_bursts(stream, threshold), f"{work}/sink", f"{work}/ckpt")

    deliver(0, rows[:10])
    deliver(1, rows[8:])  # two rows are delivered again after the restart
    closed = spark.read.parquet(f"{work}/sink")
    assert 0 < closed.count() < 10
    H.close_remaining_days(spark, spark.createDataFrame(rows, schema), f"{work}/sink", threshold, f"{work}/closing")
    got = sorted((r.day.day, r.submissions, r.burst) for r in closed.union(spark.read.parquet(f"{work}/closing")).collect())
    assert got == [(d + 1, n, n > 2) for d, n in enumerate(per_day)]


def test_micro_batches_do_not_scan_stored_reviews(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _history(spark).write.parquet(f"{work}/reviews")
    history = spark.read.parquet(f"{work}/reviews")
    stream = H.stream_scores(_stream(spark, _submissions(spark)), history, AS_OF)
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert "LogicalRDD" in plan and "reviewer_reviews" not in plan
