"""Customer scoring jobs over a folder of raw Parquet tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.config import new_output_dir
from metricforge.functions.numbering import materialize
from metricforge.operators import customers as cu
from metricforge.sources.catalog import replace_table
from metricforge.sources.files import Tables


def _inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.shop_customers, t.shop_orders, t.order_items, t.products


def features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cu.customer_features(*_inputs(spark, data_dir), as_of=as_of)


def churn_label(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cu.churn_label(*_inputs(spark, data_dir), as_of=as_of)


def prepare_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cu.prepare_features(features(spark, data_dir, as_of), churn_label(spark, data_dir, as_of))


def _prepared(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The prepared feature table, checkpointed: several jobs and estimators read it."""
    return materialize(prepare_features(spark, data_dir, as_of))


def _prepared_at(spark: SparkSession, data_dir: str, *dates) -> list[DataFrame]:
    """The prepared feature tables of several reference dates; order lines are read once for all of them."""
    customers, *shop = _inputs(spark, data_dir)
    purchases = materialize(cu.purchases_to_date(*shop))
    return [materialize(cu.prepared_features_at(customers, purchases, as_of)) for as_of in dates]


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.standardize(_prepared(spark, data_dir))


def segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    z = cu.standardize(_prepared(spark, data_dir))
    return cu.kmeans_segments(z).select("customer_id", "segment_cluster")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.stratified_split(_prepared(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.class_weights(cu.stratified_split(_prepared(spark, data_dir)))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    scores, _ = cu.churn_scores(prepared, materialize(cu.stratified_split(prepared)))
    return scores


def train_churn_model(spark: SparkSession, data_dir: str, path: str, as_of=None) -> None:
    """Train the churn model on all customers as of a date and save it under ``path``."""
    _train(_prepared(spark, data_dir, as_of), path)


def _train(prepared: DataFrame, path: str) -> None:
    cu.fit_churn_model(prepared.withColumn("is_test", F.lit(False))).save(path)


def rescore_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None, train_as_of="2025-07-05",
                        score_as_of="2026-01-01", table: str = "churn_rescoring_auc") -> DataFrame:
    """Score all customers with a churn model saved half a year earlier, and store its ROC AUC on the later period.

    ``model_path`` names a saved model; without it, one is trained as of ``train_as_of`` and saved first.
    """
    if model_path is None:
        model_path = new_output_dir(spark, "churn-model")
        earlier, later = _prepared_at(spark, data_dir, train_as_of, score_as_of)
        _train(earlier, model_path)
    else:
        later = _prepared(spark, data_dir, score_as_of)
    scores = materialize(cu.score_churn(PipelineModel.load(model_path), later))
    replace_table(cu.roc_auc(scores), table)
    return scores


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = cu.stand_in_score(churn_label(spark, data_dir))
    return scored.withColumn("predicted", (F.col("churn_proba") >= 0.5).cast("int"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the fixed stand-in score against the churn label (a check of the metric step)."""
    return cu.roc_auc(_stand_in(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the fixed stand-in score (a check of the metric step)."""
    return cu.classification_report(_stand_in(spark, data_dir))


def ltv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered value from the filled 12-month revenue and the fixed stand-in probability."""
    p = cu.stand_in_score(prepare_features(spark, data_dir))
    return p.select("customer_id", "revenue_12m", "churn_proba",
                    cu.ltv_score(F.col("revenue_12m"), F.col("churn_proba")).alias("ltv_score"))


def scoring_job(spark: SparkSession, data_dir: str, table: str = "customer_scores", as_of=None,
                feature_path: str | None = None) -> DataFrame:
    """Features, segments, churn model and tiered value, written as the ``table`` table.

    The prepared features are written once as Parquet (``feature_path``, by default a new
    folder under the shared folder) and every later step reads that copy. Segments are fitted
    on all customers, the churn model on the training split only; its test AUC and
    classification report are written beside the scores as ``<table>_metrics``. The
    scores table is replaced on every run.
    """
    path = feature_path or new_output_dir(spark, "customer-features")
    prepare_features(spark, data_dir, as_of).write.mode("overwrite").parquet(path)
    prepared = spark.read.parquet(path)
    segments = cu.kmeans_segments(cu.standardize(prepared)).select("customer_id", "segment_cluster")
    split = materialize(cu.stratified_split(prepared))
    scores, _ = cu.churn_scores(prepared, split)
    scores = materialize(scores)
    test = scores.filter("is_test")
    auc = cu.roc_auc(test).select(F.lit("roc_auc").alias("label"), F.col("auc").alias("precision"),
                                  F.lit(None).cast("double").alias("recall"), F.lit(None).cast("double").alias("f1"),
                                  (F.col("positives") + F.col("negatives")).alias("support"))
    metrics = cu.classification_report(test).unionByName(auc)
    replace_table(metrics, f"{table}_metrics")
    out = (scores.join(segments, "customer_id").join(prepared.select("customer_id", "revenue_12m"), "customer_id")
           .select("customer_id", "segment_cluster", "churn_label", "churn_proba",
                   cu.ltv_score(F.col("revenue_12m"), F.col("churn_proba")).alias("ltv_score")))
    return replace_table(out, table)


def segment_drift(spark: SparkSession, data_dir: str, earlier="2025-07-05", later="2026-01-01",
                  table: str = "customer_segment_flows") -> DataFrame:
    """How customers move between segments from one reference date to a later one.

    Each date has its own features and its own fit over all customers. The number of customers per
    pair of segments is stored as ``table``.
    """
    sides = []
    for name, prepared in zip(("from", "to"), _prepared_at(spark, data_dir, earlier, later), strict=True):
        segments = cu.kmeans_segments(cu.standardize(prepared)).select("customer_id", "segment_cluster")
        sides.append(segments.join(prepared, "customer_id").select(
            "customer_id", F.col("segment_cluster").alias(f"{name}_segment"),
            F.col("revenue_12m").cast("double").alias(f"{name}_revenue")))
    drift = materialize(sides[0].join(sides[1], "customer_id").select(
        "customer_id", "from_segment", "to_segment", "from_revenue", "to_revenue",
        (F.col("from_segment") != F.col("to_segment")).alias("moved")))
    replace_table(drift.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")), table)
    return drift


def segment_profile(spark: SparkSession, data_dir: str, table: str = "customer_scores") -> DataFrame:
    """Per-segment profile of a fresh scoring run."""
    scores = scoring_job(spark, data_dir, table=table)
    return cu.segment_profile(scores, prepare_features(spark, data_dir))
