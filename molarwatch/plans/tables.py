"""Locating and loading the base tables of one data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from molarwatch.sources import tables as T

# Reporting date of the scheduled reports.
AS_OF = dt.date(2026, 1, 1)


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table exactly as stored."""
    return spark.read.parquet(path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Typed reviews, optionally only ``columns`` (plus review_id)."""
    return T.load_reviews(raw(spark, data_dir, "reviews"), columns)


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.load_patients(raw(spark, data_dir, "patients"))


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.load_visits(raw(spark, data_dir, "visits"))
