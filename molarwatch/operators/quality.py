"""Data quality of the raw base tables: null profile, repeated rows, validation rules and one
overall score.  Each table is scanned with a single aggregate per measure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molarwatch.functions.numeric import count_if, pct, round_even
from molarwatch.policy import DEFAULT_POLICY, Policy


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): null count and share of the table's rows [1, half even]."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[count_if(F.col(f"`{c}`").isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)])
        stacked = F.stack(F.lit(len(df.columns)), *[x for i, c in enumerate(df.columns)
                                                    for x in (F.lit(c), F.col(f"n_{i}"))])
        long = agg.select(F.lit(name).alias("table_name"), "_rows", stacked.alias("column_name", "null_count"))
        parts.append(long)
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", F.col("null_count").cast("bigint").alias("null_count"),
                      round_even(pct("null_count", "_rows"), 1).alias("null_pct"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: total rows and rows identical (nulls equal) to an earlier row."""
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    return total.crossJoin(distinct).select(
        "total_rows", (F.col("total_rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: total rows and fully repeated rows."""
    parts = [repeated_rows(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _rule(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(name).alias("rule"), F.col("v").cast("bigint").alias("violations"))


def validation_rules(patients: DataFrame, reviews: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Violation count and pass flag for each of the seven validation rules on raw tables."""
    age, rating, label = F.col("age"), F.col("rating"), F.col("label")
    p = patients.agg(count_if(age.isNotNull() & ((age < 1) | (age > 120))).alias("age_range"))
    r = reviews.agg(
        count_if(rating.isNotNull() & ((rating < 1) | (rating > 5))).alias("rating_range"),
        count_if(label.isNull() | ~label.isin(*policy.labels)).alias("known_label"),
        count_if(F.length(F.coalesce(F.col("review_text"), F.lit(""))) < 10).alias("text_length"),
    )
    unknown = patients.select("primary_treatment").filter(
        F.col("primary_treatment").isNotNull() & ~F.col("primary_treatment").isin(*policy.known_treatments)
    ).agg(F.countDistinct("primary_treatment").alias("v"))
    rules = [
        _rule("age_range", p.select(F.col("age_range").alias("v"))),
        _rule("rating_range", r.select(F.col("rating_range").alias("v"))),
        _rule("known_label", r.select(F.col("known_label").alias("v"))),
        _rule("text_length", r.select(F.col("text_length").alias("v"))),
        _rule("patient_duplicates", repeated_rows(patients).select(F.col("duplicate_rows").alias("v"))),
        _rule("review_duplicates", repeated_rows(reviews).select(F.col("duplicate_rows").alias("v"))),
        _rule("known_treatment", unknown),
    ]
    return reduce(DataFrame.unionByName, rules).withColumn("passed", F.col("violations") == 0)


def data_quality_score(patients: DataFrame, visits: DataFrame, reviews: DataFrame,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One 0-100 score with a grade, from nulls, repeats and rule violations of the raw tables."""
    tables = {"patients": patients, "visits": visits, "reviews": reviews}
    nulls = null_profile(tables).agg(F.sum("null_count").cast("bigint").alias("nulls"))
    dups = duplicate_rows(tables).agg(F.sum("total_rows").alias("_rows"),
                                      F.sum("duplicate_rows").cast("bigint").alias("duplicates"))
    rules = validation_rules(patients, reviews, policy).groupBy().pivot(
        "rule", ["rating_range", "known_label", "age_range", "text_length"]).agg(F.first("violations"))
    df = nulls.crossJoin(dups).crossJoin(rules.select(
        F.col("rating_range").alias("bad_ratings"), F.col("known_label").alias("bad_labels"),
        F.col("age_range").alias("bad_ages"), F.col("text_length").alias("short_texts")))
    d = lambda c: F.col(c).cast("double")
    score = (F.lit(100.0)
             - F.least(F.lit(20.0), F.lit(100.0) * d("nulls") / (F.lit(5.0) * d("_rows")))
             - F.least(F.lit(15.0), F.lit(2.0) * d("duplicates"))
             - F.least(F.lit(10.0), F.lit(5.0) * d("bad_ratings"))
             - F.least(F.lit(10.0), F.lit(5.0) * d("bad_labels"))
             - F.least(F.lit(5.0), F.lit(2.0) * d("bad_ages"))
             - F.least(F.lit(5.0), F.lit(0.5) * d("short_texts")))
    s = round_even(F.greatest(score, F.lit(0.0)), 1)
    out = df.select(s.alias("score"), "nulls", "duplicates", "bad_ratings", "bad_labels", "bad_ages", "short_texts")
    out = out.withColumn("grade", F.when(F.col("score") >= 90, "EXCELLENT").when(F.col("score") >= 75, "GOOD")
                         .otherwise("NEEDS ATTENTION"))
    return out.select("score", "grade", "nulls", "duplicates", "bad_ratings", "bad_labels", "bad_ages", "short_texts")
