import pytest
from pyspark.sql import functions as F
from metricforge.operators import tables as tb


def test_conform_rules_on_made_up_rows(spark):
    rows = spark.createDataFrame([(1, "A", "2020-01-01", None, "sp"), (2, "B", "2020-01-01", None, "UNK"),
                                  (None, "C", "2020-01-01", None, None), (4, None, None, None, None)],
                                 "customer_id bigint, full_name string, registration_date string, city string, "
                                 "state string").withColumn("registration_date", F.to_date("registration_date"))
    good, bad = tb.conform(rows)
    assert [r["customer_id"] for r in good.collect()] == [1]
    assert {r["customer_id"]: r["failed_rule"] for r in bad.collect()} == {
        2: "state_length", None: "customer_id_not_null", 4: "full_name_not_null"}
