"""Monthly absenteeism per department kept current from the attendance stream.

Attendance rows pass an exact ``dropDuplicates`` over the whole row (state keyed by the row,
so a repeat in a later file is dropped). Each micro-batch of first-seen rows is summed per
employee and month, joined to the static employee table for the department, and summed per
department and month into the ledger. The report sums the ledger and derives the rate, with
the same rules as the batch report: unknown employees and NULL departments are dropped, NULL
hours are ignored, and the rate is NULL when nothing was worked or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metricforge.functions.dates import month_start_date
from metricforge.streaming.ledger import Ledger, run

LEDGER_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("hours_absent", T.DoubleType()),
    T.StructField("hours_worked", T.DoubleType()),
])


def departments(employees: DataFrame) -> DataFrame:
    """``employee_id, department`` of employees with a department (copies removed)."""
    return (employees.filter(F.col("department").isNotNull())
            .select("employee_id", "department").distinct())


def partials_for(employees: DataFrame):
    dept = departments(employees)

    def partials(batch: DataFrame) -> DataFrame:
        per = (batch.withColumn("month", month_start_date("work_date"))
               .groupBy("employee_id", "month")
               .agg(F.sum("hours_absent").alias("_a"), F.sum("hours_worked").alias("_w")))
        return (per.join(dept, "employee_id").groupBy("department", "month")
                .agg(F.sum("_a").alias("hours_absent"), F.sum("_w").alias("hours_worked")))

    return partials


def start(attendance: DataFrame, employees: DataFrame, ledger_path: str, checkpoint: str,
          trigger: str | None = None) -> StreamingQuery:
    """Start the stream; every row seen is kept in state, so a repeat is dropped however late it comes."""
    return run(attendance.dropDuplicates(), Ledger(ledger_path, LEDGER_SCHEMA), partials_for(employees), checkpoint, trigger)


def result(spark: SparkSession, ledger_path: str) -> DataFrame:
    parts = Ledger(ledger_path, LEDGER_SCHEMA).read(spark)
    out = parts.groupBy("department", "month").agg(
        F.coalesce(F.sum("hours_absent"), F.lit(0.0)).alias("total_hours_absent"),
        F.coalesce(F.sum("hours_worked"), F.lit(0.0)).alias("total_hours_worked"))
    total = F.col("total_hours_worked") + F.col("total_hours_absent")
    return (out.withColumn("absenteeism_rate", F.when(total != 0, F.col("total_hours_absent") / total))
            .orderBy("department", "month"))


def view_sql(ledger_path: str) -> str:
    return f"""
SELECT department, month, total_hours_absent, total_hours_worked,
       CASE WHEN total_hours_worked + total_hours_absent <> 0
            THEN total_hours_absent / (total_hours_worked + total_hours_absent) END AS absenteeism_rate
FROM (SELECT department, month, COALESCE(SUM(hours_absent), 0D) AS total_hours_absent,
             COALESCE(SUM(hours_worked), 0D) AS total_hours_worked
      FROM parquet.`{ledger_path}` GROUP BY department, month)"""


# The final result over a fully consumed stream, as one batch statement over the same tables.
ABSENTEEISM_STREAM_SQL = """
WITH a AS (SELECT DISTINCT * FROM attendance),
e AS (SELECT DISTINCT employee_id, department FROM employees WHERE department IS NOT NULL),
s AS (SELECT e.department, CAST(date_trunc('month', a.work_date) AS DATE) AS month,
             COALESCE(SUM(a.hours_absent), 0) AS total_hours_absent,
             COALESCE(SUM(a.hours_worked), 0) AS total_hours_worked
      FROM a JOIN e ON e.employee_id = a.employee_id GROUP BY 1, 2)
SELECT department, month, CAST(total_hours_absent AS DOUBLE) AS total_hours_absent,
       CAST(total_hours_worked AS DOUBLE) AS total_hours_worked,
       CASE WHEN total_hours_worked + total_hours_absent <> 0
            THEN total_hours_absent / (total_hours_worked + total_hours_absent) END AS absenteeism_rate
FROM s ORDER BY department, month
"""
