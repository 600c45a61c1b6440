"""Typed, validated base tables.

A raw table is read from Parquet or CSV, checked for its required columns (every missing one is
named in the error), cast to its declared types, and reduced to one row per key: rows that share
a key are identical copies, so ``dropDuplicates`` on the key is exact.  Extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molarwatch.functions.text import strip_unicode
from molarwatch.policy import DEFAULT_POLICY, Policy


class MissingColumnsError(ValueError):
    """A base table lacks required columns."""


# Required columns and their types, per base table.
REQUIRED: dict[str, list[tuple[str, T.DataType]]] = {
    "reviews": [
        ("review_id", T.LongType()), ("reviewer_name", T.StringType()),
        ("rating", T.IntegerType()), ("review_date", T.DateType()),
        ("review_text", T.StringType()), ("label", T.StringType()),
    ],
    "patients": [
        ("patient_id", T.LongType()), ("age", T.IntegerType()), ("gender", T.StringType()),
        ("primary_treatment", T.StringType()), ("returned_patient", T.StringType()),
        ("total_visits", T.IntegerType()), ("first_visit_date", T.DateType()),
        ("last_visit_date", T.DateType()),
    ],
    "visits": [
        ("visit_id", T.LongType()), ("patient_id", T.LongType()), ("visit_date", T.DateType()),
        ("treatment_type", T.StringType()), ("visit_number", T.IntegerType()),
        ("treatment_status", T.StringType()),
    ],
}

KEYS = {"reviews": "review_id", "patients": "patient_id", "visits": "visit_id"}
LOADED = "one_row_per_key"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw table from Parquet or from CSV with a header row."""
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    return spark.read.format(fmt).load(path)


def check_columns(df: DataFrame, table: str) -> None:
    """Fail naming every missing required column of ``table``."""
    present = set(df.columns)
    missing = [c for c, _ in REQUIRED[table] if c not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing required columns: {', '.join(missing)}")


def _typed(c: str, dtype: T.DataType, current: T.DataType) -> Column:
    if current == dtype:
        return F.col(c)
    if isinstance(dtype, T.DateType) and isinstance(current, T.StringType):
        return F.try_to_date(F.col(c), "yyyy-MM-dd")
    return F.col(c).try_cast(dtype)


def typed_table(df: DataFrame, table: str) -> DataFrame:
    """Check the schema and cast required columns to their types; other columns pass through."""
    check_columns(df, table)
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = dict(REQUIRED[table])
    cols = [c for c, _ in REQUIRED[table]] + [c for c in df.columns if c not in wanted]
    return df.select(*[
        _typed(c, wanted[c], types[c]).alias(c) if c in wanted else F.col(c) for c in cols
    ])


def one_per_key(df: DataFrame, table: str) -> DataFrame:
    """One row per key.  Rows that share a key are identical copies, so dropping repeated rows
    leaves one row per key.  A distinct over the row is a hash aggregate with map-side combining;
    keeping one row per key instead would need a sort-based aggregate for the text columns, which
    measured twice as slow on text-heavy reports.  A table stored by ``marked_loaded`` has no repeats."""
    return df if df.schema[KEYS[table]].metadata.get(LOADED) else df.distinct()


def marked_loaded(df: DataFrame, table: str) -> DataFrame:
    """A loaded table whose key column says so, which Parquet keeps: loading it again repeats no work.
    Only for tables that nothing is added to."""
    return df.withMetadata(KEYS[table], {LOADED: True})


def standardize_treatments(df: DataFrame, column: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Strip surrounding Unicode white space, then map raw spellings to canonical names exactly."""
    stripped = strip_unicode(column)
    mapped = None
    for raw, canonical in policy.treatment_aliases.items():
        mapped = (F.when(stripped == F.lit(raw), F.lit(canonical)) if mapped is None
                  else mapped.when(stripped == F.lit(raw), F.lit(canonical)))
    return df.withColumn(column, mapped.otherwise(stripped) if mapped is not None else stripped)


def load_reviews(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed reviews, one row per review_id; values pass through unchanged.

    ``columns`` keeps only those columns (and review_id) before removing repeats, so a report
    that needs a few columns reads only those from storage and shuffles only those."""
    df = typed_table(raw, "reviews")
    if columns is not None:
        df = df.select("review_id", *[c for c in columns if c != "review_id"])
    return one_per_key(df, "reviews")


def load_patients(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Typed patients, one row per patient_id, with standardised primary_treatment."""
    df = one_per_key(typed_table(raw, "patients"), "patients")
    return standardize_treatments(df, "primary_treatment", policy)


def load_visits(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Typed visits, one row per visit_id, with standardised treatment_type; orphans are kept."""
    df = one_per_key(typed_table(raw, "visits"), "visits")
    return standardize_treatments(df, "treatment_type", policy)
