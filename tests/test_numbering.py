"""Distributed positions equal a single sorted numbering, overall and per group, whatever the
partitioning, including a group holding a third of all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from molarwatch.operators.numbering import positions


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        score = rng.choice([None, 1.0, 2.5, 2.5, 7.0, rng.random()])
        data.append((i, group, score))
    return spark.createDataFrame(data, "id bigint, grp string, score double")


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_overall_positions(rows, partitions):
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = positions(rows, order, partitions=partitions).collect()
    expected = sorted(rows.collect(), key=lambda r: (r.score is None, -(r.score or 0.0), r.id))
    by_id = {r.id: r.position for r in got}
    assert [by_id[r.id] for r in expected] == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("partitions", [2, 7])
def test_group_positions(rows, partitions):
    got = positions(rows, [F.col("id").asc()], groups=["grp"], partitions=partitions).collect()
    seen: dict = {}
    for r in sorted(got, key=lambda r: r.id):
        seen[r.grp] = seen.get(r.grp, 0) + 1
        assert r.position == seen[r.grp]
