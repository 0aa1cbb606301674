"""HR indicator jobs over a folder of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.config import new_output_dir
from metricforge.functions.numbering import materialize
from metricforge.operators import hr
from metricforge.sources.files import Tables


def prepare_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return hr.prepare_employees(Tables(spark, data_dir).employees)


def headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hr.headcount_monthly(t.employees, t.attendance)


def headcount_by_department_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hr.headcount_by_department_monthly(t.employees, t.attendance)


def turnover_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hr.turnover_monthly(t.employees, t.attendance)


def absenteeism_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hr.absenteeism_by_department(t.employees, t.attendance)


def absence_by_reason_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hr.absence_by_reason_monthly(Tables(spark, data_dir).attendance)


def personnel_cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return hr.personnel_cost_by_department(Tables(spark, data_dir).employees)


def training_coverage(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    t = Tables(spark, data_dir)
    return hr.training_coverage(t.employees, t.trainings, as_of=as_of, months=months)


def tenure_bands(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return hr.tenure_bands(Tables(spark, data_dir).employees, as_of=as_of)


EXPORT_FILES = ["headcount_monthly.csv", "absenteeism_by_department.csv", "personnel_cost_by_department.csv"]


def export_indicators(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Compute the three HR indicators and write them as CSV files for BI tools.

    ``prefix`` is glued to each file name (``/share/hr_`` gives ``/share/hr_headcount_monthly.csv``);
    by default a fresh folder under the session's shared folder is used. Rerunning with the
    same prefix overwrites the files. Returns the data rows found in each written file.
    """
    t = Tables(spark, data_dir)
    employees, attendance = t.employees, t.attendance
    if prefix is None:
        prefix = new_output_dir(spark, "hr-indicators") + "/"
    reports = [hr.headcount_monthly(employees, attendance),
               hr.absenteeism_by_department(employees, attendance),
               hr.personnel_cost_by_department(employees)]
    counts = []
    for name, report in zip(EXPORT_FILES, reports):
        path = prefix + name
        hr.write_csv(report, path)
        written = spark.read.option("header", True).csv(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).withColumn("file_name", F.lit(name)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("file_name", "rows")


def department_scorecard(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The monthly scorecard of every department, also written as a CSV file for BI tools."""
    t = Tables(spark, data_dir)
    report = materialize(hr.department_scorecard(t.employees, t.attendance, t.trainings))
    hr.write_csv(report, path or new_output_dir(spark, "hr-scorecard") + "/department_scorecard.csv")
    return report.orderBy("month", "department")


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hr.absence_spells(t.employees, t.attendance)
