"""Reports keep their results when one name holds most rows, and read text only for the rows they return."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from molarwatch.operators import abuse as D
from molarwatch.plans import reports

SCHEMA = "review_id bigint, reviewer_name string, rating int, review_date date, review_text string, label string"
DAY = dt.date(2025, 3, 1)


def test_pairs_of_a_frequent_name_meet_once_in_the_grid(spark):
    # "Anonymous" holds most reviews of one day.
    rows = [(i, "Anonymous" if i < 90 else f"u{i % 7}", 3, DAY if i < 110 else None, f"text {i}", "Staff") for i in range(130)]
    reviews = spark.createDataFrame(rows, SCHEMA)
    expected = sorted((a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] and a[3] == b[3] == DAY)
    for share in (1, 30):
        assert sorted((r.id_a, r.id_b) for r in D.same_day_pairs(reviews, share).collect()) == expected


def test_pairs_of_a_busy_day_are_spread_over_tasks_however_many_other_reviews_there_are(spark):
    # 60 of 20,060 reviews share a name and a day.
    reviews = spark.range(20_060).select(
        F.col("id").alias("review_id"), F.when(F.col("id") < 60, "ann").otherwise(F.concat(F.lit("u"), "id")).alias("reviewer_name"),
        F.lit(3).alias("rating"), F.lit(DAY).alias("review_date"), F.lit("x").alias("review_text"), F.lit("Staff").alias("label"))
    # Tables this small would otherwise be joined in one task.
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        tasks = [r[0] for r in D.same_day_pairs(reviews, 10).select(F.spark_partition_id()).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) == 60 * 59 // 2
    assert max(tasks.count(task) for task in set(tasks)) < len(tasks) / 2


def test_labels_come_in_order_of_day_and_id(spark):
    days = [DAY, None, DAY - dt.timedelta(3), DAY]
    rows = [(50 - i, "ann", 3, days[i % 4], "x", [None, "Staff", "Pricing", "Neutral", "Treatment"][i % 5]) for i in range(23)]
    (got,) = D.repeat_reviewers(spark.createDataFrame(rows, SCHEMA)).collect()
    ordered = sorted((r for r in rows if r[5]), key=lambda r: (r[3] is not None, r[3] or DAY, r[0]))
    assert got.labels == ", ".join(r[5] for r in ordered) and got.reviews == 23 and got.mean_rating == 3.0


@pytest.mark.parametrize("name", ["priority_queue", "relabel_sample"])
def test_text_is_read_for_chosen_reviews_only(spark, small_dir, name):
    plan = getattr(reports, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and re.search(r"ReadSchema.*review_text", line)]
    assert scans and all("PushedFilters: [In(review_id" in line for line in scans)
