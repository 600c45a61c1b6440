"""The operators bound to one folder of tables, with production parameters.

Each function takes (spark, data_dir), applies an operator to a whole table and returns its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molarwatch.llm import (divergence, licences, mixing, neighbours, packing, quality_model, quality_rules, repeats, runs,
                            secrets, simhash, token_store)
from molarwatch.llm.common import documents, labels, new_folder


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from a bit-packed store."""
    path = new_folder(spark, "token-store")
    token_store.write_token_store(documents(spark, data_dir), path)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), 2048, keep_ids=False)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture with source weights 1, 2, 3 takes."""
    draws, sized = mixing.mix_sources(documents(spark, data_dir))
    taken = draws.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle=3, distance=2)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of base and learned quality rules for every document."""
    return quality_rules.quality_rules(documents(spark, data_dir), labels(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that knows good and unlabelled texts only."""
    return quality_model.quality_scores(documents(spark, data_dir), labels(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and a checksum of the pattern spans."""
    found = secrets.scan_secrets(documents(spark, data_dir))

    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter("spans", keep), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(lambda s: s["kind"] != "credential"), 256).alias("base_sha256"),
                        joined(lambda s: F.lit(True)).alias("spans"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families of every document, with where and how surely each notice was found."""
    found = licences.scan_licences(documents(spark, data_dir))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that also start earlier."""
    return repeats.cut_repeats(documents(spark, data_dir), 100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between all sources of each language, and the ten terms that mark each source."""
    return divergence.source_divergence(documents(spark, data_dir))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its most repeated one, and checksums of all runs
    and of the text without their repeats."""
    def more_repeated(best: Column, run: Column) -> Column:
        # length / period compared exactly; an earlier run stays on a tie
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    best = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), more_repeated)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = runs.periodic_runs(docs).withColumn("best", best)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))
