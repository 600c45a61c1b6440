"""Text classification of reviews and the evaluation of classifiers.

* ``stratified_split`` makes one exact-size, label-stratified hold-out shared by every model.
* ``tfidf_features`` and ``fit_review_classifier`` are the linear model: word 1- and 2-grams,
  a training vocabulary, smoothed idf and unit-length rows as Spark ML stages, then a class-weighted
  multinomial logistic regression.
* ``prompt_labels`` and ``normalize_responses`` are the language-model path: batch inference
  through a supplied function, then replies mapped to labels with column expressions.
* The remaining functions evaluate a predictions table ``(review_id, model, label, prediction,
  correct)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, NGram, Normalizer, RegexTokenizer,
                                StopWordsRemover)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molarwatch.functions.numeric import count_if, div0, round_even
from molarwatch.functions.text import preview, strip_unicode
from molarwatch.operators.regression import fit_softmax
from molarwatch.operators.stats import seeded_order
from molarwatch.policy import DEFAULT_POLICY, Policy

# ---------------------------------------------------------------- split


def split_cuts(reviews: DataFrame, test: float = 0.3, seed: int = 42, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per label, the last review of its hold-out in the seeded order (``_cut_h``, ``_cut_id``).

    n_test = ceil(test x n); each label gets floor(n_test x share) rows, and the remaining slots
    go to the labels with the largest remainders (ties by label).  Reviews are counted in 65,536 ranges
    of the order, and only those of the range in which a label's hold-out ends are put in order.
    """
    h = seeded_order("review_id", seed)[0]
    base = reviews.filter(F.col("label").isin(*policy.labels) & F.col("review_text").isNotNull()) \
        .select("review_id", "label", h.alias("_h"), F.shiftright(h, 48).alias("_range"))
    ranges = base.groupBy("label", "_range").agg(F.count(F.lit(1)).alias("_in"))
    counts = ranges.groupBy("label").agg(F.sum("_in").alias("_c"))
    allw = Window.partitionBy()
    n = F.sum("_c").over(allw)
    # Products of two counts exceed 64 bits on billions of reviews, so they are decimals.
    n_test = F.ceil(F.lit(str(test)).cast("decimal(9,8)") * n.cast("decimal(19,0)")).cast("bigint")
    quotas = counts.select("label", "_c", n.alias("_n"), n_test.alias("_nt"))
    prod = F.col("_nt").cast("decimal(19,0)") * F.col("_c").cast("decimal(19,0)")
    quotas = quotas.select("label", ((prod - F.pmod(prod, F.col("_n"))) / F.col("_n")).cast("bigint").alias("_base"),
                           F.pmod(prod, F.col("_n")).alias("_rem"), "_nt")
    quotas = quotas.withColumn("_left", F.col("_nt") - F.sum("_base").over(allw))
    order = Window.orderBy(F.col("_rem").desc(), F.col("label").asc())
    quotas = quotas.withColumn("_quota", F.col("_base") + F.when(F.row_number().over(order) <= F.col("_left"), 1).otherwise(0))
    upto = F.sum("_in").over(Window.partitionBy("label").orderBy("_range"))
    last = ranges.withColumn("_upto", upto).join(F.broadcast(quotas.select("label", "_quota")), "label") \
        .filter((F.col("_upto") >= F.col("_quota")) & (F.col("_upto") - F.col("_in") < F.col("_quota"))) \
        .select("label", "_range", (F.col("_quota") - F.col("_upto") + F.col("_in")).alias("_take"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("_h", "review_id"))
    return base.join(F.broadcast(last), ["label", "_range"]).withColumn("_place", place).filter(F.col("_place") == F.col("_take")) \
        .select("label", F.col("_h").alias("_cut_h"), F.col("review_id").alias("_cut_id"))


def stratified_split(reviews: DataFrame, test: float = 0.3, seed: int = 42, policy: Policy = DEFAULT_POLICY,
                     cuts: DataFrame | None = None) -> DataFrame:
    """Exact-size hold-out keeping label proportions: the first reviews of each label in a seeded hash
    order, up to its cut.  The split does not depend on partitioning, and no review is moved for it.

    ``cuts`` are those of ``split_cuts`` if already known; other columns of ``reviews`` are then kept."""
    h = seeded_order("review_id", seed)[0]
    rows = reviews.filter(F.col("label").isin(*policy.labels) & F.col("review_text").isNotNull())
    if cuts is None:
        rows, cuts = rows.select("review_id", "label"), split_cuts(reviews, test, seed, policy)
    held = (h < F.col("_cut_h")) | ((h == F.col("_cut_h")) & (F.col("review_id") <= F.col("_cut_id")))
    return rows.join(F.broadcast(cuts), "label", "left").select(
        *rows.columns, F.when(held, "test").otherwise("train").alias("split"))


# ---------------------------------------------------------------- linear model

TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def english_stop_words() -> list[str]:
    """Spark ML's English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def with_terms(df: DataFrame, stop_words: Sequence[str], text: str = "review_text", output: str = "_t") -> DataFrame:
    """Add ``output``: lower-cased word tokens of two or more word characters with stop words
    removed, followed by the 2-grams of the remaining tokens.

    The work runs in Spark ML's JVM transformers, linear in the text length."""
    tmp = df.withColumn("_txt", F.coalesce(F.col(text), F.lit("")))
    tok = RegexTokenizer(inputCol="_txt", outputCol="_tok", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True)
    stop = StopWordsRemover(inputCol="_tok", outputCol="_kept", stopWords=list(stop_words), caseSensitive=True)
    grams = NGram(n=2, inputCol="_kept", outputCol="_bi")
    out = grams.transform(stop.transform(tok.transform(tmp)))
    return out.withColumn(output, F.concat(F.col("_kept"), F.col("_bi"))).drop("_txt", "_tok", "_kept", "_bi")


@dataclass
class TfidfModel:
    """Vocabulary (most frequent first) and smoothed idf of each term, fitted on training rows."""
    vocabulary: list[str]
    idf: list[float]
    stop_words: list[str]

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i, t, w) for i, (t, w) in enumerate(zip(self.vocabulary, self.idf))], "index int, term string, idf double")


def fit_tfidf(train: DataFrame, max_terms: int = 5000, stop_words: Sequence[str] | None = None) -> TfidfModel:
    """Fit the vocabulary (the ``max_terms`` most frequent terms, ties by term) and the idf
    ln((1 + n) / (1 + df)) + 1 on training rows.  Only the bounded vocabulary reaches the driver."""
    stop = list(english_stop_words() if stop_words is None else stop_words)
    docs = with_terms(train.select("review_id", "review_text"), stop).select("review_id", "_t")
    n_docs = docs.agg(F.count(F.lit(1)).alias("_n"))
    # Occurrences and, once per review, documents: both add up within tasks before the shuffle.
    used = F.concat(F.transform("_t", lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df"))),
                    F.transform(F.array_distinct("_t"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df"))))
    stats = docs.select(F.inline(used)).groupBy("term").agg(F.sum("tf").alias("_tf"), F.sum("df").alias("_df"))
    top = stats.orderBy(F.col("_tf").desc(), F.col("term").asc()).limit(max_terms)
    top = top.crossJoin(n_docs).select(
        "term", "_tf", (F.log((F.lit(1.0) + F.col("_n")) / (F.lit(1.0) + F.col("_df"))) + F.lit(1.0)).alias("idf"))
    rows = top.orderBy(F.col("_tf").desc(), F.col("term").asc()).collect()
    return TfidfModel([r["term"] for r in rows], [float(r["idf"]) for r in rows], stop)


def tfidf_vectors(df: DataFrame, model: TfidfModel, output: str = "features") -> DataFrame:
    """Add a unit-length tf-idf vector column over the model's vocabulary."""
    termed = with_terms(df, model.stop_words, output="_terms")
    cv = CountVectorizerModel.from_vocabulary(model.vocabulary, inputCol="_terms", outputCol="_tf")
    scaled = ElementwiseProduct(scalingVec=DenseVector(model.idf), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=output)
    return norm.transform(scaled.transform(cv.transform(termed))).drop("_terms", "_tf", "_tfidf")


def tfidf_features(train: DataFrame, df: DataFrame, model: TfidfModel | None = None) -> DataFrame:
    """Long form (review_id, term, weight) of the unit-length tf-idf rows of ``df``."""
    model = model or fit_tfidf(train)
    vocab = F.broadcast(model.vocabulary_frame(df.sparkSession).select("index", "term"))
    # A review's terms are counted and weighed within its row, so nothing is shuffled.
    vector = tfidf_vectors(df.select("review_id", "review_text"), model).select("review_id", F.unwrap_udt("features").alias("_v"))
    entries = vector.select("review_id", F.col("_v.indices").alias("index"), F.col("_v.values").alias("weight"))
    return entries.select("review_id", F.inline(F.arrays_zip("index", "weight"))).join(vocab, "index").select("review_id", "term", "weight")


@dataclass
class ReviewClassifier:
    """A fitted tf-idf vocabulary, label order and logistic regression."""
    tfidf: TfidfModel
    labels: list[str]
    model: LogisticRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        feats = tfidf_vectors(df, self.tfidf)
        out = self.model.transform(feats)
        names = F.array(*[F.lit(x) for x in self.labels])
        return out.withColumn("prediction", F.element_at(names, F.col("_pred").cast("int") + 1))

    def save(self, path: str) -> None:
        """Keep the model in a new folder ``path``; fails if it already exists."""
        spark = SparkSession.getActiveSession()
        self.model.write().save(f"{path}/lr")
        self.tfidf.vocabulary_frame(spark).write.mode("errorifexists").parquet(f"{path}/vocabulary")
        spark.createDataFrame([(i, x) for i, x in enumerate(self.labels)], "index int, label string") \
            .write.mode("errorifexists").parquet(f"{path}/labels")
        spark.createDataFrame([(w,) for w in self.tfidf.stop_words], "word string") \
            .write.mode("errorifexists").parquet(f"{path}/stop_words")
        spark.createDataFrame([(path,)], "path string").write.mode("errorifexists").parquet(f"{path}/complete")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ReviewClassifier":
        vocab = spark.read.parquet(f"{path}/vocabulary").orderBy("index").collect()
        labels = [r["label"] for r in spark.read.parquet(f"{path}/labels").orderBy("index").collect()]
        stop = [r["word"] for r in spark.read.parquet(f"{path}/stop_words").collect()]
        tfidf = TfidfModel([r["term"] for r in vocab], [r["idf"] for r in vocab], stop)
        return ReviewClassifier(tfidf, labels, LogisticRegressionModel.load(f"{path}/lr"))

    @staticmethod
    def load_latest(spark: SparkSession, folder: str) -> "ReviewClassifier":
        """The most recently completed model kept under ``folder``."""
        done = spark.read.parquet(f"{folder}/*/complete").select(
            "path", F.col("_metadata.file_modification_time").alias("_t"))
        latest = done.orderBy(F.col("_t").desc()).first()
        return ReviewClassifier.load(spark, latest["path"])


def fit_review_classifier(train: DataFrame, max_terms: int = 5000, c: float = 1.0, max_iter: int = 2000,
                          tol: float = 1e-4, balanced: bool = True, policy: Policy = DEFAULT_POLICY) -> ReviewClassifier:
    """Fit the tf-idf vocabulary and a multinomial L2 logistic regression on training rows only.

    Class weights are n / (k x class count), and the penalty strength on the summed loss is 1/C.
    Features are already unit-length rows, so they are not standardised.
    """
    tfidf = fit_tfidf(train, max_terms)
    labels = list(policy.labels)
    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")) - 1
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_cc"))
    total = counts.agg(F.sum("_cc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    weighted = train.join(F.broadcast(counts), "label").crossJoin(F.broadcast(total))
    weight = (F.col("_n") / (F.col("_k") * F.col("_cc"))) if balanced else F.lit(1.0)
    data = tfidf_vectors(weighted.withColumn("_label", idx.cast("double")).withColumn("_w", weight.cast("double")), tfidf)
    model = fit_softmax(data.select("features", "_label", "_w"), len(labels), len(tfidf.vocabulary), 1.0 / c, tol, max_iter)
    return ReviewClassifier(tfidf, labels, model.setFeaturesCol("features").setPredictionCol("_pred")
                            .setProbabilityCol("_prob").setRawPredictionCol("_raw"))


def classify_reviews(model: ReviewClassifier, test: DataFrame) -> DataFrame:
    """Stored label and predicted label of each hold-out review."""
    return model.predict(test).select("review_id", "label", "prediction")


def _certainty(probabilities: str = "_prob") -> Column:
    """Log-odds of the likeliest label, in steps of a twentieth from -3 to 12 so that a table of all
    its values stays small."""
    p = F.array_max(vector_to_array(probabilities))
    return F.round(F.greatest(F.least(F.log(p / F.greatest(1 - p, F.lit(1e-9))), F.lit(12.0)), F.lit(-3.0)) * 20) / 20


def fit_calibration(model: ReviewClassifier, rows: DataFrame) -> IsotonicRegressionModel:
    """How often ``model`` is right at each certainty, learned from labelled ``rows`` it was not fitted on.

    Right and wrong predictions are counted per certainty first, so the regression sees a few hundred
    weighted points however many rows there are.  One right and one wrong prediction are added at
    the scale's ends, so that no confidence is a flat 0 or 1."""
    seen = model.predict(rows).select(_certainty().alias("certainty"), (F.col("prediction") == F.col("label")).cast("double").alias("right"))
    ends = rows.sparkSession.createDataFrame([(12.0, 1.0, 1.0), (-3.0, 0.0, 1.0)], "certainty double, right double, weight double")
    points = seen.groupBy("certainty", "right").agg(F.count(F.lit(1)).cast("double").alias("weight")).unionByName(ends)
    return IsotonicRegression(featuresCol="certainty", labelCol="right", weightCol="weight", predictionCol="confidence").fit(points)


def confident_labels(model: ReviewClassifier, calibration: IsotonicRegressionModel, reviews: DataFrame) -> DataFrame:
    """Stored and predicted label of each review with the estimated probability that it is right.
    Both depend on the text alone."""
    judged = model.predict(reviews).select("review_id", "label", "prediction", _certainty().alias("certainty"))
    return calibration.transform(judged).select("review_id", "label", "prediction", F.least(F.greatest("confidence", F.lit(0.0)), F.lit(1.0)).alias("confidence"))


def top_terms(model: ReviewClassifier, spark: SparkSession, k: int = 8) -> DataFrame:
    """Per label, the k terms with the largest coefficients [4]."""
    coef = model.model.coefficientMatrix.toArray()
    vocab = model.tfidf.vocabulary
    rows = [(model.labels[i], vocab[j], float(coef[i, j])) for i in range(coef.shape[0]) for j in range(coef.shape[1])]
    df = spark.createDataFrame(rows, "label string, term string, coefficient double")
    w = Window.partitionBy("label").orderBy(F.col("coefficient").desc(), F.col("term").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "label", "rank", "term", round_even("coefficient", 4).alias("coefficient"))


# ---------------------------------------------------------------- language-model path

def prompt_labels(reviews: DataFrame, templates: Mapping[str, str],
                  model_fn: Callable[[list[str]], Sequence[str | None]], batch_size: int = 64) -> DataFrame:
    """Fill each template's ``{review_text}`` with each review and call ``model_fn`` in batches.

    ``model_fn`` takes a list of prompts and returns one reply per prompt.  A failed call gives
    null replies (a failing batch is retried prompt by prompt, so one bad prompt costs only its
    own reply).  The small template table is broadcast; calls run in ``mapInPandas`` tasks.
    """
    spark = reviews.sparkSession
    tmpl = spark.createDataFrame(list(templates.items()), "template string, template_text string")
    prompts = reviews.select("review_id", "review_text").crossJoin(F.broadcast(tmpl)).select(
        "review_id", "template",
        F.replace(F.col("template_text"), F.lit("{review_text}"), F.coalesce(F.col("review_text"), F.lit(""))).alias("prompt"))

    def call(batch: list[str]) -> list[str | None]:
        try:
            out = list(model_fn(batch))
            if len(out) == len(batch):
                return out
        except Exception:
            pass
        replies: list[str | None] = []
        for p in batch:
            try:
                replies.append(list(model_fn([p]))[0])
            except Exception:
                replies.append(None)
        return replies

    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            replies: list[str | None] = []
            texts = pdf["prompt"].tolist()
            for i in range(0, len(texts), batch_size):
                replies.extend(call(texts[i:i + batch_size]))
            yield pd.DataFrame({"review_id": pdf["review_id"], "template": pdf["template"],
                                "prompt": pdf["prompt"], "response": pd.Series(replies, dtype="object")})

    return prompts.mapInPandas(run, "review_id long, template string, prompt string, response string")


def normalize_responses(responses: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Map a raw reply to one of the labels; replies naming none (and failures) become Neutral
    and are marked invalid.  A reply naming several labels takes the first in label order."""
    resp = F.col("response")
    t = strip_unicode(resp)
    exact = F.when(F.initcap(t).isin(*policy.labels), F.initcap(t))
    contained = None
    low = F.lower(resp)
    for lab in policy.labels:
        cond = F.contains(low, F.lit(lab.lower()))
        contained = F.when(cond, F.lit(lab)) if contained is None else contained.when(cond, F.lit(lab))
    found = F.coalesce(exact, contained)
    return responses.select("review_id", "template", F.coalesce(found, F.lit("Neutral")).alias("prediction"),
                            (resp.isNull() | found.isNull()).alias("invalid"))


def prompt_predictions(normalized: DataFrame, reviews: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The evaluation table: each labelled review's stored label beside each template's prediction."""
    labelled = reviews.filter(F.col("label").isin(*policy.labels)).select("review_id", "label", "review_text")
    df = normalized.join(labelled, "review_id", "inner")
    return df.select("review_id", F.col("template").alias("model"), "label", "prediction",
                     (F.col("prediction") == F.col("label")).alias("correct"), "review_text")


# ---------------------------------------------------------------- evaluation

def _cells(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("_n"))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per model: precision, recall, F1 and support per label, then accuracy, macro and weighted
    averages.  Built from the (model, label, prediction) counts, a table of at most k^2 rows per
    model."""
    cells = _cells(predictions)
    as_true = cells.groupBy("model", F.col("label").alias("row_label")).agg(
        F.sum("_n").alias("support"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("_n"))).alias("_tp1"))
    as_pred = cells.groupBy("model", F.col("prediction").alias("row_label")).agg(F.sum("_n").alias("_pred"))
    per = as_true.join(as_pred, ["model", "row_label"], "full_outer")
    tp = F.coalesce("_tp1", F.lit(0))
    sup = F.coalesce("support", F.lit(0))
    pred = F.coalesce("_pred", F.lit(0))
    p, r = div0(tp, pred), div0(tp, sup)
    rows = per.select("model", "row_label", p.alias("precision"), r.alias("recall"),
                      div0(F.lit(2.0) * p * r, p + r).alias("f1"), sup.cast("bigint").alias("support"))
    totals = cells.groupBy("model").agg(F.sum("_n").cast("bigint").alias("_total"),
                                        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("_n"))).alias("_ok"))
    acc = totals.select("model", F.lit("accuracy").alias("row_label"),
                        *[div0(F.coalesce("_ok", F.lit(0)), "_total").alias(c) for c in ("precision", "recall", "f1")],
                        F.col("_total").alias("support"))
    macro = rows.groupBy("model").agg(*[F.avg(c).alias(c) for c in ("precision", "recall", "f1")]) \
        .join(totals.select("model", F.col("_total").alias("support")), "model") \
        .select("model", F.lit("macro avg").alias("row_label"), "precision", "recall", "f1", "support")
    weighted = rows.groupBy("model").agg(
        *[div0(F.sum(F.col(c) * F.col("support")), F.sum("support")).alias(c) for c in ("precision", "recall", "f1")],
        F.sum("support").cast("bigint").alias("support")
    ).select("model", F.lit("weighted avg").alias("row_label"), "precision", "recall", "f1", "support")
    return reduce(DataFrame.unionByName, [rows, acc, macro, weighted])


def confusion_matrix(predictions: DataFrame, labels: Iterable[str] | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counts per (model, actual, predicted) over the full label grid, zero cells included."""
    labels = list(labels or policy.labels)
    spark = predictions.sparkSession
    lab = spark.createDataFrame([(x,) for x in labels], "actual string")
    grid = predictions.select("model").distinct().crossJoin(F.broadcast(lab)).crossJoin(
        F.broadcast(lab.select(F.col("actual").alias("predicted"))))
    cells = _cells(predictions).select("model", F.col("label").alias("actual"), F.col("prediction").alias("predicted"), "_n")
    return grid.join(cells, ["model", "actual", "predicted"], "left").select(
        "model", "actual", "predicted", F.coalesce("_n", F.lit(0)).cast("bigint").alias("reviews"))


def compare_models(report: DataFrame) -> DataFrame:
    """Accuracy and macro precision, recall and F1 [4] per model, marking the single best model
    (highest unrounded accuracy, ties to the first model name)."""
    acc = report.filter(F.col("row_label") == "accuracy").select("model", F.col("precision").alias("_acc"))
    macro = report.filter(F.col("row_label") == "macro avg").select("model", "precision", "recall", "f1")
    df = acc.join(macro, "model", "left")
    best = F.row_number().over(Window.orderBy(F.col("_acc").desc(), F.col("model").asc())) == 1
    return df.select("model", round_even("_acc", 4).alias("accuracy"), round_even("precision", 4).alias("precision"),
                     round_even("recall", 4).alias("recall"), round_even("f1", 4).alias("f1"), best.alias("best"))


def misclassified(predictions: DataFrame, k: int | None = None, width: int = 200) -> DataFrame:
    """Predictions that differ from the stored label, with a text preview (optionally the first k)."""
    df = predictions.filter(F.col("prediction") != F.col("label")).select(
        "review_id", "model", "label", "prediction", preview("review_text", width).alias("preview"))
    return df.orderBy("review_id", "model").limit(k) if k else df


def human_review_queue(predictions: DataFrame, model: str = "v2", policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Predictions of labels the model handles weakly, routed to a person with a reason."""
    df = predictions.filter((F.col("model") == model) & F.col("prediction").isin(*policy.human_review_labels))
    reason = F.concat(F.lit("Predicted "), F.col("prediction"),
                      F.lit(", a label with low precision for automatic handling"))
    return df.select("review_id", "label", "prediction", F.lit("Human review").alias("route"), reason.alias("reason"))


def confidence_tiers(predictions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Confidence tier and handling per prediction (evaluation only: it needs the true label)."""
    weak_pred = F.col("prediction").isin(*policy.weak_labels)
    weak_any = weak_pred | F.col("label").isin(*policy.weak_labels)
    conf = (F.when(F.col("correct") & weak_pred, "Medium").when(F.col("correct"), "High")
            .when(weak_any, "Low").otherwise("Medium"))
    df = predictions.select("review_id", "model", conf.alias("confidence"))
    c = F.col("confidence")
    return df.withColumn("handling", F.when(c == "High", "auto").when(c == "Medium", "monitor").otherwise("human"))


def threshold_metrics(predictions: DataFrame, thresholds: Sequence[int] = (1, 2, 3, 4, 5),
                      escalate_on: str = "prediction") -> DataFrame:
    """Escalation quality of rating thresholds: a row is a violation when its true label is
    Treatment, escalated when ``escalate_on`` is Treatment and its rating (null as 3) is at or
    below the threshold.  Rows are first reduced to counts per (violation, flag, rating)."""
    spark = predictions.sparkSession
    base = predictions.groupBy(
        (F.col("label") == "Treatment").alias("_v"),
        F.coalesce(F.col(escalate_on) == "Treatment", F.lit(False)).alias("_t"),
        F.coalesce(F.col("rating"), F.lit(3)).alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
    th = spark.createDataFrame([(int(t),) for t in thresholds], "threshold int")
    df = th.crossJoin(base)
    esc = F.col("_t") & (F.col("_r") <= F.col("threshold"))
    v = F.coalesce(F.col("_v"), F.lit(False))
    per = df.groupBy("threshold").agg(
        F.sum(F.when(v & esc, F.col("_n")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(~v & esc, F.col("_n")).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(v & ~esc, F.col("_n")).otherwise(0)).cast("bigint").alias("fn"),
        F.sum(F.when(~v & ~esc, F.col("_n")).otherwise(0)).cast("bigint").alias("tn"))
    per = th.join(per, "threshold", "left").select(
        "threshold", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")])
    p = round_even(div0(F.col("tp"), F.col("tp") + F.col("fp")), 2)
    r = round_even(div0(F.col("tp"), F.col("tp") + F.col("fn")), 2)
    out = per.select("threshold", "tp", "fp", "fn", "tn", p.alias("precision"), r.alias("recall"),
                     round_even(div0(F.col("fp"), F.col("fp") + F.col("tn")), 2).alias("fpr"))
    return out.withColumn("f1", round_even(div0(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                                F.col("precision") + F.col("recall")), 2))
