import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metricforge.functions.numbering import materialize
from metricforge.operators import customers as cu
from metricforge.plans import customers as jobs
from metricforge.sources.files import Tables
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (jobs.features, cu.CUSTOMER_FEATURES_SQL),
    (jobs.churn_label, cu.CHURN_LABEL_SQL),
    (jobs.prepare_features, cu.PREPARE_FEATURES_SQL),
    (jobs.standardize, cu.STANDARDIZE_SQL),
    (jobs.roc_auc, cu.ROC_AUC_SQL),
    (jobs.classification_report, cu.CLASSIFICATION_REPORT_SQL),
    (jobs.ltv_score, cu.LTV_SCORE_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    d = odd_dir() if sf == "odd" else sf_dir(sf)
    assert_same(job(spark, d), d, sql)


def test_split_quotas_by_largest_remainder():
    assert cu.split_quotas({0: 80, 1: 20}) == {0: 24, 1: 6}
    assert cu.split_quotas({0: 5, 1: 5}) == {0: 2, 1: 1}
    q = cu.split_quotas({0: 7, 1: 3, 2: 1})
    assert sum(q.values()) == math.ceil(0.3 * 11)


def test_stratified_split_is_exact_and_repeatable(spark):
    d = sf_dir("0.01")
    a = jobs.stratified_split(spark, d)
    sizes = {r["churn_label"]: r["n"] for r in a.groupBy("churn_label").agg(F.count("*").alias("n")).collect()}
    quotas = cu.split_quotas(sizes)
    got = {r["churn_label"]: r["t"] for r in a.groupBy("churn_label").agg(F.count_if("is_test").alias("t")).collect()}
    assert got == quotas
    b = cu.stratified_split(jobs._prepared(spark, d).repartition(3))
    assert a.exceptAll(b).count() == 0


def test_class_weights_from_training_counts(spark):
    rows = {r["churn_label"]: r for r in jobs.class_weights(spark, sf_dir("0.01")).collect()}
    n = sum(r["train_rows"] for r in rows.values())
    for r in rows.values():
        assert r["weight"] == pytest.approx(n / (len(rows) * r["train_rows"]))


def test_metrics_on_a_small_case(spark):
    # Made-up labels and scores with a tie between a positive and a negative.
    df = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.4), (3, 1, 0.4), (4, 1, 0.8)],
                               "customer_id bigint, churn_label int, churn_proba double")
    assert cu.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    rep = {r["label"]: r for r in cu.classification_report(df.withColumn(
        "predicted", (F.col("churn_proba") >= 0.5).cast("int"))).collect()}
    assert rep["1"]["precision"] == 1.0 and rep["1"]["recall"] == 0.5
    assert rep["accuracy"]["precision"] == 0.75


def test_ltv_tiers(spark):
    df = spark.createDataFrame([(100.0, 0.29), (100.0, 0.3), (100.0, 0.59), (100.0, 0.6), (100.0, None)],
                               "r double, p double")
    assert [r[0] for r in df.select(cu.ltv_score(F.col("r"), F.col("p"))).collect()] == [300, 200, 200, 100, 100]


def test_kmeans_rules(spark):
    d = sf_dir("0.01")
    z = cu.standardize(jobs._prepared(spark, d))
    seg = cu.kmeans_segments(z)
    rows = seg.collect()
    pts = {}
    for r in rows:
        pts.setdefault(r["segment_cluster"], []).append((r["z_revenue_12m"], r["z_txn_count_12m"], r["z_avg_ticket_12m"]))
    assert set(pts) == {0, 1, 2, 3}
    centres = {c: tuple(sum(p[i] for p in v) / len(v) for i in range(3)) for c, v in pts.items()}
    revs = [centres[c][0] for c in sorted(centres)]
    assert revs == sorted(revs)

    def dist(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    for c, v in pts.items():
        for p in v:
            own = dist(p, centres[c])
            assert all(own <= dist(p, centres[o]) + 1e-9 for o in centres)


def test_churn_scores_quality(spark):
    d = sf_dir("0.1")
    scores = jobs.churn_scores(spark, d)
    assert scores.filter((F.col("churn_proba") < 0) | (F.col("churn_proba") > 1)).count() == 0
    n = scores.count()
    _, expected = duckdb_rows(d, "SELECT COUNT(DISTINCT customer_id) FROM shop_customers")
    assert n == expected[0][0]
    auc = cu.roc_auc(scores.filter("is_test")).first()["auc"]
    if n >= 10000:
        assert auc >= 0.70


def test_scoring_job_and_profile(spark, scratch_dir):
    d = sf_dir("0.01")
    out = jobs.scoring_job(spark, d, table="scores_under_test", feature_path=scratch_dir + "/features")
    assert out.columns == ["customer_id", "segment_cluster", "churn_label", "churn_proba", "ltv_score"]
    labels = jobs.churn_label(spark, d)
    assert out.select("customer_id", "churn_label").exceptAll(labels).count() == 0
    assert out.count() == labels.count()
    prepared = jobs.prepare_features(spark, d)
    bad = (out.join(prepared.select("customer_id", "revenue_12m"), "customer_id")
           .filter(F.col("ltv_score") != cu.ltv_score(F.col("revenue_12m"), F.col("churn_proba"))))
    assert bad.count() == 0
    assert {r[0] for r in out.select("segment_cluster").distinct().collect()} <= {0, 1, 2, 3}
    prof = cu.segment_profile(out, prepared)
    assert prof.agg(F.sum("customers")).first()[0] == out.count()
    metrics = {r["label"] for r in spark.table("scores_under_test_metrics").collect()}
    assert {"0", "1", "accuracy", "roc_auc"} <= metrics


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_running_totals_give_the_features_of_any_date(spark, sf):
    d = odd_dir() if sf == "odd" else sf_dir(sf)
    dates = ["2025-07-05", "2026-01-01", "2019-01-01"]
    for as_of, got in zip(dates, jobs._prepared_at(spark, d, *dates), strict=True):
        expected = jobs.prepare_features(spark, d, as_of)
        assert got.dtypes == expected.dtypes
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_jobs_on_two_dates_read_order_lines_once(spark, monkeypatch):
    reads = []
    monkeypatch.setattr(cu, "transactions", lambda *tables, read=cu.transactions: reads.append(1) or read(*tables))
    jobs.segment_drift(spark, sf_dir("0.001"), table="drift_reads_test")
    assert len(reads) == 1
    jobs.rescore_saved_model(spark, sf_dir("0.001"), table="rescoring_reads_test")
    assert len(reads) == 2


def test_segment_drift_compares_two_dates(spark):
    d = sf_dir("0.001")
    rows = jobs.segment_drift(spark, d, table="drift_test").collect()
    assert len(rows) == Tables(spark, d).shop_customers.count()
    assert all(r.moved == (r.from_segment != r.to_segment) for r in rows)
    earlier = {r.customer_id: float(r.revenue_12m) for r in jobs.prepare_features(spark, d, as_of="2025-07-05").collect()}
    assert {r.customer_id: r.from_revenue for r in rows} == earlier
    flows = {(r.from_segment, r.to_segment): r.customers for r in spark.table("drift_test").collect()}
    assert flows == Counter((r.from_segment, r.to_segment) for r in rows)


def test_saved_model_gives_the_same_scores_again(spark, scratch_dir):
    path = f"{scratch_dir}/model"
    jobs.train_churn_model(spark, sf_dir("0.001"), path, "2025-07-05")
    first, second = (sorted(map(str, jobs.rescore_saved_model(spark, sf_dir("0.001"), path).collect())) for _ in range(2))
    assert first == second and len(first) == jobs.features(spark, sf_dir("0.001")).count()
    assert spark.table("churn_rescoring_auc").count() == 1


def _made_up_customers(spark, rows):
    values = [f"id % {n} AS {c}" for c, n in zip(cu.MODEL_FEATURES, (97, 13, 31, 5, 17), strict=True)]
    label = "CAST((id % 97 + id % 7) % 2 AS INT) AS churn_label"
    return spark.range(rows).selectExpr("id AS customer_id", *values, label, "false AS is_test")


def test_churn_model_does_not_depend_on_partitions(spark):
    customers = _made_up_customers(spark, 600)
    scores = []
    for data in (customers.coalesce(1), customers.repartition(5, "churn_label")):
        model = cu.fit_churn_model(data, trees=5, depth=3)
        scores.append(sorted(map(tuple, cu.score_churn(model, customers).collect())))
    assert scores[0] == scores[1]


def test_churn_model_trains_in_even_partitions(spark, monkeypatch):
    trained = []
    keep = lambda train: trained.append(materialize(train)) or trained[-1]
    monkeypatch.setattr(cu, "materialize", keep)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        cu.fit_churn_model(_made_up_customers(spark, 20_000), trees=1, depth=1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    largest = trained[0].groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 5_000
