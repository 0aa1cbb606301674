"""Workforce indicators: headcount, absenteeism, personnel cost, turnover, training and tenure.

Shared rules:

* Exact repeated employee and attendance rows count once (``dropDuplicates``).
* A termination date is read as ISO ``yyyy-MM-dd`` text; anything else means still employed.
* Someone is employed in a month when hired on or before its last day and not terminated
  before its first day: the months of employment are [hire month, termination month].

Headcounts sweep over the months in which people come and go: an employment adds one person in its
first month and takes one away after its last, however long it is. Attendance is reduced to
one row per employee (or employee and month) before it meets the employee table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricforge.config import as_date
from metricforge.functions.dates import minus_months, month_start_date

SALARY_SUM = T.DecimalType(28, 2)

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# --------------------------------------------------------------------------- preparation

def parse_iso_date(text: F.Column) -> F.Column:
    """ISO ``yyyy-MM-dd`` text (surrounding blanks ignored) as a date; NULL for anything else."""
    t = F.trim(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def prepare_employees(employees: DataFrame) -> DataFrame:
    """De-duplicated employees with ``termination_date`` parsed and unreadable text flagged."""
    e = employees.dropDuplicates()
    parsed = parse_iso_date(F.col("termination_date"))
    blank = F.col("termination_date").isNull() | (F.trim(F.col("termination_date")) == "")
    return e.select("employee_id", "full_name", "department", "salary", "hire_date",
                    parsed.alias("termination_date"),
                    (~blank & parsed.isNull()).alias("bad_termination"))


PREPARED_EMPLOYEES_SQL = """
SELECT employee_id, full_name, department, salary, hire_date,
       CASE WHEN regexp_full_match(trim(termination_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(termination_date), '%Y-%m-%d') AS DATE) END AS termination_date,
       NOT (termination_date IS NULL OR trim(termination_date) = '')
       AND (CASE WHEN regexp_full_match(trim(termination_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(termination_date), '%Y-%m-%d') AS DATE) END) IS NULL AS bad_termination
FROM (SELECT DISTINCT * FROM employees)
"""


def distinct_attendance(attendance: DataFrame) -> DataFrame:
    """Attendance without exact repeats, dealt by employee.

    The rows are small on disk and large in memory: dropping repeats first would hold those of a whole file
    split in one task, without making them fewer. With a number of partitions given, Spark does not merge them.
    """
    partitions = int(attendance.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return attendance.repartition(partitions, "employee_id").dropDuplicates()


def attendance_months(attendance: DataFrame) -> DataFrame:
    """Distinct first days of the months that have any attendance row."""
    return attendance.select(month_start_date("work_date").alias("month")).distinct()


# --------------------------------------------------------------------------- headcount

def disjoint_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of months ``_s`` to ``_e`` such that those of the same ``keys`` cover each month once.

    Each span keeps only the months after the end of those that began before it.
    """
    earlier = Window.partitionBy(*keys).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.filter("_s <= _e").withColumn("_s", F.greatest("_s", F.add_months(F.max("_e").over(earlier), 1)))
            .filter("_s <= _e"))


def employments(prepared: DataFrame, group: list[str]) -> DataFrame:
    """The months in which each employee was employed, as disjoint spans per ``group`` and employee."""
    still = F.lit(dt.date(9999, 1, 1))
    spans = prepared.filter(F.col("hire_date").isNotNull()).select(
        *group, "employee_id", F.trunc("hire_date", "MM").alias("_s"), F.coalesce(F.trunc("termination_date", "MM"), still).alias("_e"))
    return disjoint_spans(spans, [*group, "employee_id"])


def span_changes(spans: DataFrame, group: list[str]) -> DataFrame:
    """By how much the number of ``spans`` that cover a month changes, per ``group``: at most two rows for each span."""
    comes = F.struct(F.col("_s").alias("month"), F.lit(1).alias("change"))
    goes = F.struct(F.add_months("_e", 1).alias("month"), F.lit(-1).alias("change"))
    return (spans.select(*group, F.inline(F.array(comes, goes)))
            .groupBy(*group, "month").agg(F.sum("change").alias("change")))


def headcount_changes(prepared: DataFrame, group: list[str]) -> DataFrame:
    """By how much the headcount of each ``group`` changes from one month to the next.

    Someone with several employments that overlap counts once.
    """
    return span_changes(employments(prepared.filter(F.col("employee_id").isNotNull()), group), group)


def headcounts(changes: DataFrame, months: DataFrame, group: list[str] | None = None) -> DataFrame:
    """People in each of ``months`` and ``group``, where there are any, from the ``changes`` of their number.

    Changes are summed per calendar month first; each sum then counts in all later months.
    """
    group = group or []
    bounds = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    lo, hi = (F.lit(bounds[name]).cast("date") for name in ("lo", "hi"))
    changes = (changes.select(*group, "change", F.greatest("month", lo).alias("_from"))
               .filter(F.col("_from") <= hi).groupBy(*group, "_from").agg(F.sum("change").alias("change")))
    later = F.explode(F.sequence("_from", hi, F.expr("INTERVAL 1 MONTH"))).alias("month")
    return (changes.select(*group, "change", later).groupBy(*group, "month").agg(F.sum("change").alias("headcount"))
            .filter("headcount > 0").join(months, "month"))


def headcount_monthly(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """People employed at any time in each month that has attendance (0 when nobody)."""
    months = attendance_months(attendance)
    counted = headcounts(headcount_changes(prepare_employees(employees), []), months)
    return (months.join(counted, "month", "left")
            .select("month", F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"))
            .orderBy("month"))


_HEADCOUNT_CTES = """
WITH e AS (""" + PREPARED_EMPLOYEES_SQL + """),
m AS (SELECT DISTINCT CAST(date_trunc('month', work_date) AS DATE) AS month FROM attendance),
em AS (SELECT m.month, e.employee_id, e.department FROM m JOIN e
       ON e.hire_date IS NOT NULL AND e.hire_date < m.month + INTERVAL 1 MONTH
      AND (e.termination_date IS NULL OR e.termination_date >= m.month))
"""

HEADCOUNT_MONTHLY_SQL = _HEADCOUNT_CTES + """
SELECT m.month, CAST(COUNT(DISTINCT em.employee_id) AS BIGINT) AS headcount
FROM m LEFT JOIN em ON em.month = m.month GROUP BY m.month ORDER BY m.month
"""


def headcount_by_department_monthly(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Monthly headcount per department (NULL department is its own group)."""
    months = attendance_months(attendance)
    changes = headcount_changes(prepare_employees(employees), ["department"])
    return (headcounts(changes, months, ["department"]).select("month", "department", "headcount")
            .orderBy("month", F.col("department").asc_nulls_last()))


HEADCOUNT_BY_DEPARTMENT_MONTHLY_SQL = _HEADCOUNT_CTES + """
SELECT month, department, COUNT(DISTINCT employee_id) AS headcount FROM em GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST
"""


def turnover_monthly(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Leavers per attendance month over that month's headcount."""
    heads = headcount_monthly(employees, attendance)
    leavers = (prepare_employees(employees).filter(F.col("termination_date").isNotNull())
               .groupBy(month_start_date("termination_date").alias("month"))
               .agg(F.count_distinct("employee_id").alias("leavers")))
    out = heads.join(leavers, "month", "left").withColumn("leavers", F.coalesce("leavers", F.lit(0)).cast("bigint"))
    rate = F.when(F.col("headcount") != 0, F.col("leavers").cast("double") / F.col("headcount"))
    return out.select("month", "headcount", "leavers", rate.alias("turnover_rate")).orderBy("month")


TURNOVER_MONTHLY_SQL = _HEADCOUNT_CTES + """
, h AS (SELECT m.month, CAST(COUNT(DISTINCT em.employee_id) AS BIGINT) AS headcount
        FROM m LEFT JOIN em ON em.month = m.month GROUP BY m.month),
l AS (SELECT CAST(date_trunc('month', termination_date) AS DATE) AS month, COUNT(DISTINCT employee_id) AS leavers
      FROM e WHERE termination_date IS NOT NULL GROUP BY 1)
SELECT h.month, h.headcount, CAST(COALESCE(l.leavers, 0) AS BIGINT) AS leavers,
       CASE WHEN h.headcount <> 0 THEN COALESCE(l.leavers, 0) / h.headcount END AS turnover_rate
FROM h LEFT JOIN l ON l.month = h.month ORDER BY h.month
"""


# --------------------------------------------------------------------------- absence

def _rate(absent: str, worked: str) -> F.Column:
    total = F.col(worked) + F.col(absent)
    return F.when(total != 0, F.col(absent) / total)


def absenteeism(employees: DataFrame, attendance: DataFrame, by_month: bool = False) -> DataFrame:
    """Hours absent over hours worked plus absent per department (and month when asked).

    Attendance is summed per employee (and month) before the join to employees, so a person
    with many rows, or a hot key, is combined map-side.
    """
    keys = ["employee_id"] + (["month"] if by_month else [])
    a = distinct_attendance(attendance)
    if by_month:
        a = a.withColumn("month", month_start_date("work_date"))
    per = (a.filter(F.col("employee_id").isNotNull()).groupBy(*keys)
           .agg(F.sum("hours_absent").alias("_a"), F.sum("hours_worked").alias("_w")))
    dept = (employees.dropDuplicates().filter(F.col("department").isNotNull())
            .select("employee_id", "department").distinct())
    j = per.join(dept, "employee_id")
    group = ["department"] + (["month"] if by_month else [])
    out = j.groupBy(*group).agg(F.coalesce(F.sum("_a"), F.lit(0.0)).alias("total_hours_absent"),
                                F.coalesce(F.sum("_w"), F.lit(0.0)).alias("total_hours_worked"))
    return out.select(*group, "total_hours_absent", "total_hours_worked",
                      _rate("total_hours_absent", "total_hours_worked").alias("absenteeism_rate"))


def absenteeism_by_department(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    return absenteeism(employees, attendance).orderBy("department")


ABSENTEEISM_BY_DEPARTMENT_SQL = """
WITH a AS (SELECT DISTINCT * FROM attendance),
e AS (SELECT DISTINCT employee_id, department FROM employees WHERE department IS NOT NULL),
s AS (SELECT e.department, COALESCE(SUM(a.hours_absent), 0) AS total_hours_absent,
             COALESCE(SUM(a.hours_worked), 0) AS total_hours_worked
      FROM a JOIN e ON e.employee_id = a.employee_id GROUP BY 1)
SELECT department, CAST(total_hours_absent AS DOUBLE) AS total_hours_absent,
       CAST(total_hours_worked AS DOUBLE) AS total_hours_worked,
       CASE WHEN total_hours_worked + total_hours_absent <> 0
            THEN total_hours_absent / (total_hours_worked + total_hours_absent) END AS absenteeism_rate
FROM s ORDER BY department
"""


def absence_by_reason_monthly(attendance: DataFrame) -> DataFrame:
    """Absence days, hours and people per month and reason (reasons as stored)."""
    a = distinct_attendance(attendance).filter(F.col("hours_absent") > 0)
    return (a.groupBy(month_start_date("work_date").alias("month"), "absence_reason")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("hours_absent").alias("hours_absent"),
                 F.count_distinct("employee_id").alias("people")))


ABSENCE_BY_REASON_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, absence_reason, COUNT(*) AS days,
       CAST(SUM(hours_absent) AS DOUBLE) AS hours_absent, COUNT(DISTINCT employee_id) AS people
FROM (SELECT DISTINCT * FROM attendance) WHERE hours_absent > 0 GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- cost, staff, training

def personnel_cost_by_department(employees: DataFrame) -> DataFrame:
    """Salary total and employee count per department, leavers included."""
    e = employees.dropDuplicates().filter(F.col("department").isNotNull())
    return (e.groupBy("department")
            .agg(F.coalesce(F.sum("salary"), F.lit(0)).cast(SALARY_SUM).alias("total_salary"),
                 F.count("employee_id").alias("headcount"))
            .orderBy("department"))


PERSONNEL_COST_BY_DEPARTMENT_SQL = """
SELECT department, CAST(COALESCE(SUM(salary), 0) AS DECIMAL(28,2)) AS total_salary, COUNT(employee_id) AS headcount
FROM (SELECT DISTINCT * FROM employees) WHERE department IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def current_staff(prepared: DataFrame, as_of: dt.date) -> DataFrame:
    """Employees hired on or before ``as_of`` and not terminated before it."""
    d = F.lit(as_of)
    return prepared.filter(F.col("hire_date").isNotNull() & (F.col("hire_date") <= d)
                           & (F.col("termination_date").isNull() | (F.col("termination_date") >= d)))


def training_coverage(employees: DataFrame, trainings: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Share of each department's current staff with a training completed in the look-back."""
    day = as_date(as_of)
    start = minus_months(day, months)
    staff = current_staff(prepare_employees(employees), day).filter(F.col("department").isNotNull())
    trained_ids = (trainings.filter(F.col("completed_on").between(F.lit(start), F.lit(day)))
                   .select(F.col("employee_id").alias("_t")).distinct())
    j = staff.join(trained_ids, staff["employee_id"] == trained_ids["_t"], "left")
    out = j.groupBy("department").agg(
        F.count_distinct("employee_id").alias("staff"),
        F.count_distinct(F.when(F.col("_t").isNotNull(), F.col("employee_id"))).alias("trained"))
    return out.select("department", "staff", "trained",
                      (F.col("trained") / F.col("staff")).alias("coverage")).orderBy("department")


TRAINING_COVERAGE_SQL = """
WITH e AS (""" + PREPARED_EMPLOYEES_SQL + """),
s AS (SELECT * FROM e WHERE department IS NOT NULL AND hire_date IS NOT NULL AND hire_date <= DATE '2026-01-01'
      AND (termination_date IS NULL OR termination_date >= DATE '2026-01-01')),
t AS (SELECT DISTINCT employee_id FROM trainings
      WHERE completed_on BETWEEN DATE '2025-01-01' AND DATE '2026-01-01')
SELECT s.department, COUNT(DISTINCT s.employee_id) AS staff, COUNT(DISTINCT t.employee_id) AS trained,
       COUNT(DISTINCT t.employee_id) / COUNT(DISTINCT s.employee_id) AS coverage
FROM s LEFT JOIN t ON t.employee_id = s.employee_id GROUP BY 1 ORDER BY 1
"""


def completed_years(start: F.Column, day: dt.date) -> F.Column:
    """Whole years from ``start`` to ``day``: the anniversary must have been reached."""
    d = F.lit(day)
    before_anniversary = (F.month(d) < F.month(start)) | (
        (F.month(d) == F.month(start)) & (F.dayofmonth(d) < F.dayofmonth(start)))
    return F.year(d) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)


def tenure_band(years: F.Column) -> F.Column:
    return (F.when(years < 1, "<1").when(years <= 2, "1-2").when(years <= 5, "3-5")
            .when(years <= 10, "6-10").otherwise(">10"))


def tenure_bands(employees: DataFrame, as_of=None) -> DataFrame:
    """Current staff and mean salary per department and band of completed service years."""
    day = as_date(as_of)
    staff = current_staff(prepare_employees(employees), day)
    banded = staff.withColumn("band", tenure_band(completed_years(F.col("hire_date"), day)))
    return (banded.groupBy("department", "band")
            .agg(F.count_distinct("employee_id").alias("staff"), F.avg("salary").alias("avg_salary")))


TENURE_BANDS_SQL = """
WITH e AS (""" + PREPARED_EMPLOYEES_SQL + """),
s AS (SELECT *, 2026 - year(hire_date) - CASE WHEN (1 < month(hire_date)) OR (1 = month(hire_date) AND 1 < day(hire_date))
                                         THEN 1 ELSE 0 END AS years
      FROM e WHERE hire_date IS NOT NULL AND hire_date <= DATE '2026-01-01'
      AND (termination_date IS NULL OR termination_date >= DATE '2026-01-01'))
SELECT department, CASE WHEN years < 1 THEN '<1' WHEN years <= 2 THEN '1-2' WHEN years <= 5 THEN '3-5'
                        WHEN years <= 10 THEN '6-10' ELSE '>10' END AS band,
       COUNT(DISTINCT employee_id) AS staff,
       CAST(CAST((CAST(SUM(salary * 100) AS HUGEINT) * 20000 + COUNT(salary)) // (2 * COUNT(salary)) AS DECIMAL(38,6))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_salary
FROM s GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- scorecard

def department_scorecard(employees: DataFrame, attendance: DataFrame, trainings: DataFrame,
                         training_months: int = 12) -> DataFrame:
    """Headcount, turnover, absenteeism and training coverage per department and attendance month.

    An employee counts as trained in a month when a training was completed in it or in the
    ``training_months - 1`` months before. Employment and training are spans of months, and so is
    their overlap: nobody has a row per month.
    """
    e = prepare_employees(employees).filter(F.col("department").isNotNull())
    months, group = attendance_months(attendance), ["department"]
    employed = employments(e, group)
    done = trainings.select("employee_id", month_start_date("completed_on").alias("_s")).dropna()
    covered = disjoint_spans(done.withColumn("_e", F.add_months("_s", training_months - 1)), ["employee_id"])
    overlap = employed.alias("w").join(covered.alias("t"), "employee_id").select(
        *group, F.greatest("w._s", "t._s").alias("_s"), F.least("w._e", "t._e").alias("_e")).filter("_s <= _e")
    leavers = (e.filter(F.col("termination_date").isNotNull())
               .groupBy("department", month_start_date("termination_date").alias("month"))
               .agg(F.count_distinct("employee_id").alias("leavers")))
    hours = (absenteeism(employees, attendance, by_month=True)
             .select("department", "month", F.col("total_hours_absent").alias("hours_absent"),
                     F.col("total_hours_worked").alias("hours_worked")))
    # Each part has one row per department and month at most, so that adding them up joins them.
    parts = headcounts(span_changes(employed, group), months, group)
    for part in (headcounts(span_changes(overlap, group), months, group).withColumnRenamed("headcount", "trained"), leavers, hours):
        parts = parts.unionByName(part, allowMissingColumns=True)
    figures = ["headcount", "trained", "leavers", "hours_absent", "hours_worked"]
    out = (parts.groupBy("department", "month").agg(*[F.sum(name).alias(name) for name in figures])
           .filter(F.col("headcount").isNotNull()).fillna(0, subset=figures))
    return out.select("department", "month", "headcount", "leavers", (F.col("leavers") / F.col("headcount")).alias("turnover_rate"),
                      "hours_absent", "hours_worked", _rate("hours_absent", "hours_worked").alias("absenteeism_rate"),
                      "trained", (F.col("trained") / F.col("headcount")).alias("training_coverage")).orderBy("month", "department")


DEPARTMENT_SCORECARD_SQL = _HEADCOUNT_CTES + """
, h AS (SELECT department, month, COUNT(DISTINCT employee_id) AS headcount FROM em WHERE department IS NOT NULL GROUP BY 1, 2),
l AS (SELECT department, CAST(date_trunc('month', termination_date) AS DATE) AS month, COUNT(DISTINCT employee_id) AS leavers
      FROM e WHERE termination_date IS NOT NULL GROUP BY 1, 2),
d AS (SELECT DISTINCT employee_id, department FROM employees),
a AS (SELECT d.department, CAST(date_trunc('month', work_date) AS DATE) AS month,
             COALESCE(SUM(hours_absent), 0) AS hours_absent, COALESCE(SUM(hours_worked), 0) AS hours_worked
      FROM (SELECT DISTINCT * FROM attendance) x JOIN d ON d.employee_id = x.employee_id GROUP BY 1, 2),
t AS (SELECT em.department, em.month, COUNT(DISTINCT em.employee_id) AS trained
      FROM em JOIN trainings t ON t.employee_id = em.employee_id
       AND t.completed_on >= em.month - INTERVAL 11 MONTH AND t.completed_on < em.month + INTERVAL 1 MONTH GROUP BY 1, 2),
j AS (SELECT department, month, headcount, COALESCE(leavers, 0) AS leavers, CAST(COALESCE(hours_absent, 0) AS DOUBLE) AS hours_absent,
             CAST(COALESCE(hours_worked, 0) AS DOUBLE) AS hours_worked, COALESCE(trained, 0) AS trained
      FROM h LEFT JOIN l USING (department, month) LEFT JOIN a USING (department, month) LEFT JOIN t USING (department, month))
SELECT department, month, headcount, leavers, leavers / headcount AS turnover_rate, hours_absent, hours_worked,
       CASE WHEN hours_worked + hours_absent <> 0 THEN hours_absent / (hours_worked + hours_absent) END AS absenteeism_rate,
       trained, trained / headcount AS training_coverage
FROM j ORDER BY month, department
"""


# --------------------------------------------------------------------------- export

def csv_ready(df: DataFrame) -> DataFrame:
    """Dates written as ``yyyy-MM`` month labels, as the BI files expect."""
    cols = [F.date_format(F.col(n), "yyyy-MM").alias(n) if t == "date" else F.col(n) for n, t in df.dtypes]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV file (a directory with a single part) with a header, overwriting old output.

    The reports written this way have one row per month or department, so one writer task
    is enough.
    """
    (csv_ready(df).coalesce(1).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("nullValue", "")
     .csv(path))


# --------------------------------------------------------------------------- absence spells

def absence_spells(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Runs of consecutive recorded workdays with absence, one row per person and spell.

    Spells, not hours, are what frequent short absences show up in (the Bradford factor is
    spells squared times days). Attendance is first reduced to one row per person and day
    (exact repeats dropped, hours of any other rows of the same day summed); a day is absent
    when its absent hours are above zero. Consecutive means adjacent among the person's own
    recorded days, so weekends and days off without a row do not break a spell. A spell is
    the run between two present days, found as "gaps and islands": a day's position among all
    the person's days minus its position among their absent days is constant within a run.

    The windows are partitioned by employee, and one person has at most one row per calendar
    day, so no window partition can grow beyond the calendar span, however skewed the data.
    Department is the person's department as stored, NULL for people missing from employees.
    """
    days = (distinct_attendance(attendance).groupBy("employee_id", "work_date")
            .agg(F.sum("hours_absent").alias("hours_absent")))
    by_person = Window.partitionBy("employee_id").orderBy("work_date")
    ranked = days.withColumn("_pos", F.row_number().over(by_person)).filter(F.col("hours_absent") > 0)
    islands = ranked.withColumn("_run", F.col("_pos") - F.row_number().over(by_person))
    spells = (islands.groupBy("employee_id", "_run")
              .agg(F.min("work_date").alias("spell_start"), F.max("work_date").alias("spell_end"),
                   F.count(F.lit(1)).alias("days"), F.sum("hours_absent").alias("hours_absent")))
    dept = employees.select("employee_id", "department").dropDuplicates(["employee_id"])
    return (spells.join(dept, "employee_id", "left")
            .select("employee_id", "department", "spell_start", "spell_end", "days", "hours_absent"))


ABSENCE_SPELLS_SQL = """
WITH d AS (SELECT employee_id, work_date, SUM(hours_absent) AS h
           FROM (SELECT DISTINCT * FROM attendance) GROUP BY 1, 2),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY work_date) AS pos FROM d),
a AS (SELECT *, pos - ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY work_date) AS run
      FROM p WHERE h > 0),
s AS (SELECT employee_id, run, MIN(work_date) AS spell_start, MAX(work_date) AS spell_end,
             COUNT(*) AS days, CAST(SUM(h) AS DOUBLE) AS hours_absent FROM a GROUP BY 1, 2),
e AS (SELECT DISTINCT employee_id, department FROM employees)
SELECT s.employee_id, e.department, spell_start, spell_end, days, hours_absent
FROM s LEFT JOIN e ON e.employee_id = s.employee_id
"""
