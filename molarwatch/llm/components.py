"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node it
sees, so long chains shrink quickly and the links end as one star per component.  A round is two
aggregates with map-side combining and two joins; no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molarwatch.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links (src > dst) after hanging neighbours on each node's smallest neighbour."""
    seen = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) if larger else links
    low = seen.groupBy("src").agg(F.min("dst").alias("_low")).withColumn("_low", F.least("_low", "src"))
    hung = seen.join(low, "src")
    if larger:
        hung = hung.filter("dst > src").select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
    else:
        hung = hung.select(F.col("dst").alias("src"), F.col("_low").alias("dst")).unionByName(
            low.select("src", F.col("_low").alias("dst")))
    return hung.filter("src > dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: long) but each component's
    smallest, which is the component's id."""
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before or not state[0]:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = state
        links = stored(_star(_star(links, larger=True), larger=False))
