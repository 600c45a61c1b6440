"""Scheduled reports: each function takes a session and the folder holding the base tables
(one Parquet file per table, named after it) and returns the report as a DataFrame.

Reports that persist output (the typed tables, the moderation queue, model and stream sinks)
write under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molarwatch.operators import abuse as D
from molarwatch.operators import adjudication as J
from molarwatch.operators import classify as G
from molarwatch.operators import moderation as M
from molarwatch.operators import quality as Q
from molarwatch.operators import retention as B
from molarwatch.operators import stats as S
from molarwatch.operators import trends as E
from molarwatch.operators.campaigns import copy_campaigns
from molarwatch.plans import tables as PT
from molarwatch.plans.tables import AS_OF
from molarwatch.session import work_dir
from molarwatch.sources import tables as ST
from molarwatch.sources.sinks import write_table
from molarwatch.streaming import jobs as H


# What a report reads of reviews unless it needs their text.
FACTS = ["reviewer_name", "rating", "review_date", "label"]

# Every run writes under a folder of its own, so replacing output only ever touches folders this
# run created.
RUN = uuid.uuid4().hex[:12]


def _out(spark: SparkSession, kind: str, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/runs/{RUN}/{kind}/{tag}"


# ---------------------------------------------------------------- loading

def _load_and_write(spark: SparkSession, data_dir: str, name: str, loader, output: str | None) -> DataFrame:
    """Write to ``output``, replacing an earlier table there, or to this run's own folder."""
    target = output or f"{_out(spark, 'tables', data_dir)}/{name}"
    write_table(loader(PT.raw(spark, data_dir, name)), target, replace=True)
    return spark.read.parquet(target)


def load_reviews(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed review table, one row per review_id, written for later jobs."""
    return _load_and_write(spark, data_dir, "reviews", ST.load_reviews, output)


def load_patients(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed patient table with standardised treatment names, written for later jobs."""
    return _load_and_write(spark, data_dir, "patients", ST.load_patients, output)


def load_visits(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed visit table with standardised treatment names, written for later jobs."""
    return _load_and_write(spark, data_dir, "visits", ST.load_visits, output)


# ---------------------------------------------------------------- moderation

def _queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.moderation_queue(PT.reviews(spark, data_dir, FACTS), AS_OF)


def moderation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review scored and numbered worst first; writes the full queue and the case queue."""
    queue = _queue(spark, data_dir)
    base = _out(spark, "moderation", data_dir)
    write_table(queue, f"{base}/queue", replace=True)
    written = spark.read.parquet(f"{base}/queue")
    write_table(M.case_queue(written), f"{base}/cases", replace=True)
    return written


def case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.moderation_queue(PT.reviews(spark, data_dir, FACTS), AS_OF, urgent_only=True)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.risk_score(PT.reviews(spark, data_dir, FACTS), AS_OF)


def moderation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.moderation_metrics(_classified(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.risk_summary(M.classify_severity(PT.reviews(spark, data_dir, ["label", "rating"])))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.severity_distribution(M.classify_severity(PT.reviews(spark, data_dir, ["label", "rating"])))


def priority_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.priority_queue(PT.reviews(spark, data_dir, FACTS), AS_OF, texts=PT.reviews(spark, data_dir, ["review_text"]))


def weekly_moderation(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.weekly_moderation(PT.reviews(spark, data_dir, ["label", "rating", "review_date"]))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tier_distribution(PT.reviews(spark, data_dir, ["label", "rating"]))


def category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.category_risk(PT.reviews(spark, data_dir, FACTS), AS_OF)


def score_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_incoming(PT.raw(spark, data_dir, "incoming_reviews"), PT.reviews(spark, data_dir, FACTS), AS_OF)


def auto_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade incoming submissions by the topic that the kept classifier of stored reviews gives them."""
    return M.triage_submissions(PT.raw(spark, data_dir, "incoming_reviews"), _classifier(spark, data_dir))


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.policy_backtest(PT.reviews(spark, data_dir, FACTS), PT.raw(spark, data_dir, "policy_grid"))


def review_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.review_slice(M.classify_severity(PT.reviews(spark, data_dir, FACTS)), year=2025, max_rating=3)


def complaint_rating_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.complaint_rating_tiers(PT.reviews(spark, data_dir, ["label", "rating"]))


def appeal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.appeal_status(_queue(spark, data_dir), PT.raw(spark, data_dir, "appeals"))


def appeal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = M.classify_severity(PT.reviews(spark, data_dir, ["review_id", "label", "rating"]))
    return M.appeal_summary(M.with_appeals(reviews, PT.raw(spark, data_dir, "appeals")))


def appeal_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.appeal_audit_sample(appeal_status(spark, data_dir), ST.typed_table(PT.raw(spark, data_dir, "reviews"), "reviews"))


def arrival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.arrival_rate(PT.reviews(spark, data_dir, ["review_date"]))


def ops_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = PT.reviews(spark, data_dir, FACTS)
    return M.ops_capacity(M.classify_severity(reviews), reviews)


def backlog_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.backlog_clearance(M.classify_severity(PT.reviews(spark, data_dir, FACTS)), PT.raw(spark, data_dir, "staffing"))


# ---------------------------------------------------------------- abuse

def daily_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_bursts(PT.reviews(spark, data_dir, ["label", "rating", "review_date"]))


def burst_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.burst_summary(PT.reviews(spark, data_dir, FACTS))


def burst_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.burst_status(PT.reviews(spark, data_dir, ["label", "rating", "review_date"]))


def repeat_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.repeat_reviewers(PT.reviews(spark, data_dir, FACTS))


def suspicious_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.suspicious_reviewers(PT.reviews(spark, data_dir, FACTS))


def suspicion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.suspicion_summary(D.suspicious_reviewers(PT.reviews(spark, data_dir, FACTS)))


def account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.account_risk(PT.reviews(spark, data_dir, FACTS))


def account_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.account_actions(account_risk(spark, data_dir))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.text_fingerprints(PT.reviews(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.exact_duplicates(PT.reviews(spark, data_dir))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.near_duplicate_pairs(PT.reviews(spark, data_dir))


def same_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.same_day_pairs(PT.reviews(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duplicate_report(PT.reviews(spark, data_dir))


def duplicate_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duplicate_figures(PT.reviews(spark, data_dir))


def submission_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide on every incoming submission and write each decision's submissions to a folder of their own."""
    accounts = f"{_out(spark, 'routing', data_dir)}/accounts"
    write_table(D.account_risk(PT.reviews(spark, data_dir, FACTS)), accounts, replace=True)
    routed = D.route_submissions(PT.raw(spark, data_dir, "incoming_reviews"), spark.read.parquet(accounts))
    target = f"{_out(spark, 'routing', data_dir)}/submissions"
    write_table(routed, target, partition_by=["decision"], replace=True)
    return spark.read.schema(routed.schema).parquet(target).select("submission_id", "reject_reason", "action", "decision")


def burst_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.burst_incidents(PT.reviews(spark, data_dir, FACTS), texts=PT.reviews(spark, data_dir, ["reviewer_name", "review_text"]))


# ---------------------------------------------------------------- trends

def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.period_volume(PT.reviews(spark, data_dir, FACTS), "month", by_label=True).withColumnRenamed("period", "month")


def complaint_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.complaint_growth(PT.reviews(spark, data_dir, ["label", "rating", "review_date"]))


def emerging_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.emerging_monthly(PT.reviews(spark, data_dir, FACTS))


def quarterly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.quarterly_volume(PT.reviews(spark, data_dir, ["label", "rating", "review_date"]))


def emerging_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.emerging_quarterly(PT.reviews(spark, data_dir, FACTS))


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.volume_trend(PT.reviews(spark, data_dir, FACTS))


def rating_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.rating_slope(PT.reviews(spark, data_dir, FACTS))


def service_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.service_quality(PT.reviews(spark, data_dir, FACTS))


def first_last_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.first_last_trend(PT.reviews(spark, data_dir, FACTS))


# ---------------------------------------------------------------- data quality

def _raw_three(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: PT.raw(spark, data_dir, n) for n in ("reviews", "patients", "visits")}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_profile(_raw_three(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(_raw_three(spark, data_dir))


def validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validation_rules(PT.raw(spark, data_dir, "patients"), PT.raw(spark, data_dir, "reviews"))


def data_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _raw_three(spark, data_dir)
    return Q.data_quality_score(t["patients"], t["visits"], t["reviews"])


# ---------------------------------------------------------------- retention

def treatment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.treatment_volume(PT.visits(spark, data_dir))


def completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.completion_rates(PT.visits(spark, data_dir))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.return_rates(PT.patients(spark, data_dir))


def dropout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.dropout_rates(PT.patients(spark, data_dir))


def visit_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.visit_engagement(PT.patients(spark, data_dir))


def treatment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.treatment_trends(PT.visits(spark, data_dir))


def visit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.visit_outliers(PT.patients(spark, data_dir))


def outliers_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.outliers_by_treatment(B.visit_outliers(PT.patients(spark, data_dir)))


def cohort_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.cohort_deltas(PT.patients(spark, data_dir), PT.reviews(spark, data_dir, FACTS))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.retention_cohorts(ST.typed_table(PT.raw(spark, data_dir, "visits"), "visits"))


def patient_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.patient_reconciliation(PT.patients(spark, data_dir), PT.visits(spark, data_dir))


def visits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.visits_by_month(PT.visits(spark, data_dir))


def visits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.visits_by_year(PT.visits(spark, data_dir))


def mean_visits_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.mean_visits_by_treatment(PT.patients(spark, data_dir))


def review_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.review_breakdowns(PT.reviews(spark, data_dir, ["label", "rating"]))


def patient_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.patient_slice(PT.patients(spark, data_dir), treatment="Filling", gender="Female")


def top_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = PT.patients(spark, data_dir)
    return B.top_treatments(PT.visits(spark, data_dir), patients.filter(F.col("returned_patient") == "No"))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = PT.reviews(spark, data_dir, FACTS)
    return B.overview_kpis(PT.patients(spark, data_dir), PT.visits(spark, data_dir), reviews,
                           D.daily_bursts(reviews), M.classify_severity(reviews))


def high_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.high_risk_patients(PT.patients(spark, data_dir))


def behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.behavior_segments(PT.patients(spark, data_dir))


def dropout_vs_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.dropout_vs_complaints(PT.patients(spark, data_dir), PT.reviews(spark, data_dir, FACTS))


def completion_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.completion_vs_sentiment(PT.visits(spark, data_dir), PT.reviews(spark, data_dir, FACTS))


def patient_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.patient_risk_profile(PT.patients(spark, data_dir), PT.visits(spark, data_dir), AS_OF)


def followup_risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.followup_risk_queue(PT.patients(spark, data_dir))


def treatment_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.treatment_risk_tiers(PT.patients(spark, data_dir))


def visit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.visit_distribution(PT.patients(spark, data_dir))


def low_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.low_engagement(PT.patients(spark, data_dir))


# ---------------------------------------------------------------- statistics

def visits_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.anova(PT.patients(spark, data_dir), "primary_treatment", "total_visits")


def label_rating_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.label_rating_chi_square(PT.reviews(spark, data_dir, FACTS))


def non_return_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.non_return_chi_square(PT.patients(spark, data_dir))


def relabel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.relabel_sample(PT.reviews(spark, data_dir, ["label"]), texts=PT.reviews(spark, data_dir, ["review_text"]))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = PT.reviews(spark, data_dir, FACTS).select("review_id", F.col("label").alias("original_label"))
    return S.label_agreement(PT.raw(spark, data_dir, "relabels").join(reviews, "review_id", "inner"))


def adjudicated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.adjudicated_labels(PT.reviews(spark, data_dir, ["label"]), PT.raw(spark, data_dir, "relabels"),
                                normalize_responses(spark, data_dir))


# ---------------------------------------------------------------- classification

def _with_text_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of reviews.  Only whether a text is there matters, so no text reaches the removal of repeated rows."""
    raw = PT.raw(spark, data_dir, "reviews").withColumn("review_text", F.when(F.col("review_text").isNotNull(), ""))
    return ST.load_reviews(raw, ["label", "review_text"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.stratified_split(_with_text_marks(spark, data_dir))


def _split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and hold-out rows with their texts.  They are stored, since a fit reads them several times."""
    reviews = PT.reviews(spark, data_dir, ["label", "review_text"])
    rows = G.stratified_split(reviews, cuts=G.split_cuts(_with_text_marks(spark, data_dir)))
    target = f"{_out(spark, 'splits', data_dir)}/reviews"
    write_table(rows, target, replace=True)
    stored = spark.read.parquet(target)
    return stored.filter(F.col("split") == "train"), stored.filter(F.col("split") == "test")


def _fit_and_keep(spark: SparkSession, data_dir: str, train: DataFrame) -> G.ReviewClassifier:
    model = G.fit_review_classifier(train)
    model.save(f"{_out(spark, 'models', data_dir)}/{uuid.uuid4().hex[:8]}")
    return model


def _classifier(spark: SparkSession, data_dir: str) -> G.ReviewClassifier:
    """The kept classifier of this folder's reviews, fitted now if none is kept yet."""
    try:
        return G.ReviewClassifier.load_latest(spark, _out(spark, "models", data_dir))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        train, _ = _split_rows(spark, data_dir)
        return _fit_and_keep(spark, data_dir, train)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form tf-idf weights of every split review over the training vocabulary."""
    train, test = _split_rows(spark, data_dir)
    return G.tfidf_features(train, train.unionByName(test))


def review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on training reviews, keep the model, predict every hold-out review."""
    train, test = _split_rows(spark, data_dir)
    return G.classify_reviews(_fit_and_keep(spark, data_dir, train), test)


def calibrated_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label hold-out reviews with a confidence learned on a fifth of the training reviews."""
    train, test = _split_rows(spark, data_dir)
    aside = F.pmod(F.xxhash64("review_id", F.lit(42)), F.lit(5)) == 0
    model = G.fit_review_classifier(train.filter(~aside))
    return G.confident_labels(model, G.fit_calibration(model, train.filter(aside)), test)


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_terms(_classifier(spark, data_dir), spark)


def normalize_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.normalize_responses(PT.raw(spark, data_dir, "model_responses"))


def prompt_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.prompt_predictions(normalize_responses(spark, data_dir), PT.reviews(spark, data_dir))


def _scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``prompt_predictions`` for figures that need no text."""
    reviews = PT.reviews(spark, data_dir, FACTS).withColumn("review_text", F.lit(None).cast("string"))
    return G.prompt_predictions(normalize_responses(spark, data_dir), reviews)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.classification_report(_scored_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.confusion_matrix(_scored_predictions(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.compare_models(classification_report(spark, data_dir))


def misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.misclassified(prompt_predictions(spark, data_dir))


def human_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.human_review_queue(_scored_predictions(spark, data_dir))


def confidence_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.confidence_tiers(_scored_predictions(spark, data_dir))


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.accuracy_interval(_scored_predictions(spark, data_dir))


def model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = PT.reviews(spark, data_dir, FACTS).select("review_id", "review_date")
    return S.model_monitoring(_scored_predictions(spark, data_dir).join(dates, "review_id"))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _scored_predictions(spark, data_dir).filter(F.col("model") == "v2")
    ratings = PT.reviews(spark, data_dir, FACTS).select("review_id", "rating")
    return G.threshold_metrics(preds.join(ratings, "review_id", "left"))


# ---------------------------------------------------------------- streams

def _submissions_glob(data_dir: str) -> str:
    # A one-file glob lets the file stream source read a single stored file.
    p = PT.path(data_dir, "incoming_reviews")
    return p[:-1] + "[" + p[-1] + "]"


def _stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = PT.raw(spark, data_dir, "incoming_reviews").schema
    return H.read_submissions(spark, _submissions_glob(data_dir), schema)


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving submissions into an append-only sink and return its rows."""
    base = _out(spark, "streams/scores", data_dir)
    scored = H.stream_scores(_stream_source(spark, data_dir), PT.reviews(spark, data_dir, FACTS), AS_OF)
    H.run_first_deliveries(scored, f"{base}/sink", f"{base}/checkpoint")
    return H.first_deliveries(spark, f"{base}/sink", scored.schema).drop("received_at")


def stream_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running submissions per risk level, kept as a table replaced each micro-batch."""
    base = _out(spark, "streams/risk_counts", data_dir)
    H.run_complete_to_table(H.stream_risk_counts(_stream_source(spark, data_dir)), f"{base}/table", f"{base}/checkpoint")
    return H.latest_complete(spark, f"{base}/table")


def stream_copy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep arriving submissions once each, then report the copy-paste campaigns among them."""
    base = _out(spark, "streams/posts", data_dir)
    posts = H.stream_posts(_stream_source(spark, data_dir))
    H.run_to_files(posts, f"{base}/sink", f"{base}/checkpoint")
    return copy_campaigns(spark.read.schema(posts.schema).parquet(f"{base}/sink"))


def stream_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed days of arriving submissions against the historical burst threshold.  The input
    table is bounded, so after the stream drains the days still open are closed in batch."""
    base = _out(spark, "streams/bursts", data_dir)
    threshold = H.burst_threshold(PT.reviews(spark, data_dir, ["review_date"]))
    H.run_to_files(H.stream_bursts(_stream_source(spark, data_dir), threshold), f"{base}/sink", f"{base}/checkpoint")
    closing = f"{base}/closing-{uuid.uuid4().hex[:8]}"
    H.close_remaining_days(spark, PT.raw(spark, data_dir, "incoming_reviews"), f"{base}/sink", threshold, closing)
    return spark.read.parquet(f"{base}/sink").unionByName(spark.read.parquet(closing))
