"""The nightly run: check and load the raw tables, write every standing report, list what was written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molarwatch.operators import abuse as D
from molarwatch.operators import moderation as M
from molarwatch.plans import reports as R
from molarwatch.plans import tables as PT
from molarwatch.sources import tables as ST
from molarwatch.sources.sinks import write_table

LOADERS = {"reviews": ST.load_reviews, "patients": ST.load_patients, "visits": ST.load_visits}

# Reports computed from the loaded tables alone.
STANDING = (
    R.treatment_volume, R.completion_rates, R.return_rates, R.dropout_rates, R.mean_visits_by_treatment, R.visits_by_month,
    R.high_risk_patients, R.visits_anova, R.label_rating_chi_square, R.treatment_risk_tiers, R.visit_outliers,
    R.visit_distribution, R.daily_bursts, R.burst_summary, R.suspicious_reviewers, R.exact_duplicates, R.duplicate_report,
    R.followup_risk_queue, R.emerging_quarterly, R.quarterly_volume, R.service_quality, R.moderation_metrics,
    R.moderation_queue, R.risk_summary, R.severity_distribution, R.account_risk, R.appeal_summary, R.ops_capacity,
    R.review_classifier,
)


def nightly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """``report, rows`` of every standing report, counted in the report as written.

    A raw table without a required column fails the run before anything is written.  Reports read the loaded
    tables, and those that sum up another report read that one.  A rerun in the same session replaces them all."""
    raw = {name: PT.raw(spark, data_dir, name) for name in LOADERS}
    for name, table in raw.items():
        ST.check_columns(table, name)
    base = R._out(spark, "nightly", data_dir)
    tables = f"{base}/tables"
    for name, table in raw.items():
        write_table(ST.marked_loaded(LOADERS[name](table), name), PT.path(tables, name), replace=True)
    write_table(PT.raw(spark, data_dir, "appeals"), PT.path(tables, "appeals"), replace=True)

    written: dict[str, DataFrame] = {}

    def write(name: str, report: DataFrame) -> None:
        write_table(report, f"{base}/reports/{name}", replace=True)
        written[name] = spark.read.schema(report.schema).parquet(f"{base}/reports/{name}")

    for report in STANDING:
        write(report.__name__, report(spark, tables))
    write("case_queue", M.case_queue(written["moderation_queue"]))
    write("appeal_status", M.appeal_status(written["moderation_queue"], PT.raw(spark, tables, "appeals")))
    write("suspicion_summary", D.suspicion_summary(written["suspicious_reviewers"]))
    write("duplicate_figures", D.duplicate_figures(PT.reviews(spark, tables), pairs=written["duplicate_report"]))

    # A row of the duplicate report stands for all pairs of reviews that carry its two texts.
    size = {"duplicate_report": F.coalesce(F.sum(F.col("copies_a") * F.col("copies_b")), F.lit(0))}
    return reduce(DataFrame.unionByName, [
        report.agg(size.get(name, F.count(F.lit(1))).cast("bigint").alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, report in written.items()])
