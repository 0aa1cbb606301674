import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from metricforge.operators import hr
from metricforge.plans import hr as jobs
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (jobs.prepare_employees, hr.PREPARED_EMPLOYEES_SQL, False),
    (jobs.headcount_monthly, hr.HEADCOUNT_MONTHLY_SQL, True),
    (jobs.headcount_by_department_monthly, hr.HEADCOUNT_BY_DEPARTMENT_MONTHLY_SQL, True),
    (jobs.turnover_monthly, hr.TURNOVER_MONTHLY_SQL, True),
    (jobs.absenteeism_by_department, hr.ABSENTEEISM_BY_DEPARTMENT_SQL, True),
    (jobs.absence_by_reason_monthly, hr.ABSENCE_BY_REASON_MONTHLY_SQL, False),
    (jobs.personnel_cost_by_department, hr.PERSONNEL_COST_BY_DEPARTMENT_SQL, True),
    (jobs.training_coverage, hr.TRAINING_COVERAGE_SQL, True),
    (jobs.tenure_bands, hr.TENURE_BANDS_SQL, False),
    (jobs.absence_spells, hr.ABSENCE_SPELLS_SQL, False),
    (jobs.department_scorecard, hr.DEPARTMENT_SCORECARD_SQL, True),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, ordered, sf):
    d = odd_dir() if sf == "odd" else sf_dir(sf)
    assert_same(job(spark, d), d, sql, ordered)


def test_employees_without_termination_dates_count_as_employed(spark, scratch_dir):
    source = spark.read.parquet(f"{sf_dir('0.001')}/employees.parquet").drop("termination_date")
    source.write.parquet(f"{scratch_dir}/employees.parquet")
    prepared = jobs.prepare_employees(spark, scratch_dir)
    assert prepared.count() == source.distinct().count()
    assert prepared.filter("termination_date IS NOT NULL OR bad_termination").count() == 0


def test_headcount_edge_cases(spark):
    # Made-up staff: A hired 31 Jan, B left 1 Mar, C left 28 Feb, D has no hire date,
    # E has a termination before the hire, F an unreadable termination text.
    employees = spark.createDataFrame([
        (1, "A", "X", None, "2023-01-31", None),
        (2, "B", "X", None, "2023-01-01", "2023-03-01"),
        (3, "C", "Y", None, "2023-01-01", "2023-02-28"),
        (4, "D", "Y", None, None, None),
        (5, "E", None, None, "2023-03-10", "2023-01-05"),
        (6, "F", None, None, "2023-01-01", "n/a"),
        (6, "F", None, None, "2023-01-01", "n/a"),
    ], "employee_id bigint, full_name string, department string, salary decimal(18,2), hire_date string, "
       "termination_date string").withColumn("hire_date", F.to_date("hire_date"))
    attendance = spark.createDataFrame([(9, "2023-01-10", 8.0, 0.0, None), (9, "2023-03-10", 8.0, 0.0, None)],
                                       "employee_id bigint, work_date string, hours_worked double, "
                                       "hours_absent double, absence_reason string"
                                       ).withColumn("work_date", F.to_date("work_date"))
    got = {str(r["month"]): r["headcount"] for r in hr.headcount_monthly(employees, attendance).collect()}
    assert got == {"2023-01-01": 4, "2023-03-01": 3}
    by_dept = {(str(r["month"]), r["department"]): r["headcount"]
               for r in hr.headcount_by_department_monthly(employees, attendance).collect()}
    assert by_dept == {("2023-01-01", "X"): 2, ("2023-01-01", "Y"): 1, ("2023-01-01", None): 1,
                       ("2023-03-01", "X"): 2, ("2023-03-01", None): 1}
    flags = {r["employee_id"]: r["bad_termination"] for r in hr.prepare_employees(employees).collect()}
    assert flags == {1: False, 2: False, 3: False, 4: False, 5: False, 6: True}


def test_export_writes_three_files(spark, scratch_dir):
    d = sf_dir("0.01")
    prefix = os.path.join(scratch_dir, "hr_")
    got = {r["file_name"]: r["rows"] for r in jobs.export_indicators(spark, d, prefix).collect()}
    expected = {
        "headcount_monthly.csv": len(duckdb_rows(d, hr.HEADCOUNT_MONTHLY_SQL)[1]),
        "absenteeism_by_department.csv": len(duckdb_rows(d, hr.ABSENTEEISM_BY_DEPARTMENT_SQL)[1]),
        "personnel_cost_by_department.csv": len(duckdb_rows(d, hr.PERSONNEL_COST_BY_DEPARTMENT_SQL)[1]),
    }
    assert got == expected
    first = spark.read.option("header", True).csv(prefix + "headcount_monthly.csv").first()
    assert len(first["month"]) == 7 and first["month"][4] == "-"
    again = {r["file_name"]: r["rows"] for r in jobs.export_indicators(spark, d, prefix).collect()}
    assert again == expected


def test_absence_spells_against_brute_force(spark):
    import datetime as dt
    from pyspark.sql.types import StructType
    from metricforge.sources.files import RAW_SCHEMAS

    d0 = dt.date(2024, 1, 1)
    # Made-up attendance: person 1 has a spell across a weekend gap in the rows, a repeated
    # row, a day split over two rows, and a NULL-hours day, which counts as present.
    rows = [
        (1, d0, 8.0, 0.0, None), (1, d0 + dt.timedelta(1), 0.0, 8.0, "SICK"),
        (1, d0 + dt.timedelta(1), 0.0, 8.0, "SICK"), (1, d0 + dt.timedelta(4), 4.0, 4.0, "PARTIAL"),
        (1, d0 + dt.timedelta(5), 8.0, None, None), (1, d0 + dt.timedelta(6), 0.0, 3.0, "SICK"),
        (1, d0 + dt.timedelta(6), 0.0, 5.0, "UNPAID"), (2, d0, 0.0, 8.0, "VACATION"),
        (3, d0, 8.0, 0.0, None),
    ]
    att = spark.createDataFrame(rows, RAW_SCHEMAS["attendance"])
    emp = spark.createDataFrame([(1, "A", "Ops", None, d0, None)], StructType(RAW_SCHEMAS["employees"].fields))
    got = sorted(tuple(r) for r in hr.absence_spells(emp, att).collect())
    # brute force: walk each person's distinct days in order
    per_day = {}
    for e, day, _, h, _ in set(rows):
        per_day.setdefault(e, {}).setdefault(day, []).append(h)
    expected = []
    for e, days in per_day.items():
        run = []
        for day in sorted(days) + [None]:
            hs = [h for h in days.get(day, []) if h is not None] if day else []
            absent = day is not None and hs and sum(hs) > 0
            if absent:
                run.append((day, sum(hs)))
            elif run:
                expected.append((e, "Ops" if e == 1 else None, run[0][0], run[-1][0], len(run),
                                 sum(h for _, h in run)))
                run = []
    assert got == sorted(expected)
    assert (1, "Ops", d0 + dt.timedelta(1), d0 + dt.timedelta(4), 2, 12.0) in got


def test_headcount_counts_people_with_several_employments_once(spark):
    # Made-up staff, hired again or listed twice with other dates, some without an id or department
    rng = random.Random(5)
    day = lambda: dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(900))
    staff = [(rng.choice([None, *range(30)]), "N", rng.choice(["X", "Y", None]), None, rng.choice([None, day(), day(), day()]),
              rng.choice([None, str(day()), str(day()), str(day())])) for _ in range(150)]
    worked = [dt.date(2022, month, 9) for month in (2, 3, 7, 12)] + [dt.date(2024, 12, 31)]
    employees = spark.createDataFrame(staff, "employee_id bigint, full_name string, department string, salary decimal(18,2), "
                                             "hire_date date, termination_date string")
    attendance = spark.createDataFrame([(1, d, 8.0, 0.0, None) for d in worked], "employee_id bigint, work_date date, "
                                       "hours_worked double, hours_absent double, absence_reason string")
    people = {}
    for month in {d.replace(day=1) for d in worked}:
        for person, _, department, _, hired, left in staff:
            if person is not None and hired and hired.replace(day=1) <= month and (left is None or left >= str(month)):
                people.setdefault((month, department), set()).add(person)
                people.setdefault(month, set()).add(person)
    expected = {key: len(found) for key, found in people.items()}
    got = {r["month"]: r["headcount"] for r in hr.headcount_monthly(employees, attendance).collect()}
    got |= {(r["month"], r["department"]): r["headcount"] for r in hr.headcount_by_department_monthly(employees, attendance).collect()}
    assert got == expected
    assert hr.headcount_changes(hr.prepare_employees(employees), []).count() <= 2 * len(staff)
    assert hr.headcount_monthly(employees, attendance.limit(0)).count() == 0


def test_scorecard_counts_people_with_several_employments_and_trainings_once(spark):
    # Made-up staff and trainings; ids, departments and dates may be missing
    rng = random.Random(8)
    day = lambda: dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(900))
    staff = [(rng.choice([None, *range(25)]), "N", rng.choice(["X", "Y", None]), None, rng.choice([None, day(), day()]),
              rng.choice([None, str(day()), str(day())])) for _ in range(80)]
    courses = [(i, rng.choice([None, *range(25)]), "C", rng.choice([None, day(), day()]), 4.0) for i in range(40)]
    employees = spark.createDataFrame(staff, "employee_id bigint, full_name string, department string, salary decimal(18,2), "
                                             "hire_date date, termination_date string")
    trainings = spark.createDataFrame(courses, "training_id bigint, employee_id bigint, course_code string, completed_on date, hours double")
    months = [dt.date(2022, 3, 1), dt.date(2023, 2, 1), dt.date(2024, 5, 1)]
    attendance = spark.createDataFrame([(1, m, 8.0, 0.0, None) for m in months], "employee_id bigint, work_date date, "
                                       "hours_worked double, hours_absent double, absence_reason string")
    expected = {}
    for m in months:
        recent = {person for _, person, _, done, _ in courses
                  if done and 0 <= (m.year - done.year) * 12 + m.month - done.month < 12}
        for department in ("X", "Y"):
            people = {p for p, _, d, _, hired, left in staff
                      if d == department and hired and hired.replace(day=1) <= m and (left is None or left >= str(m))}
            if people:
                expected[m, department] = len(people), len(people & recent - {None})
    report = hr.department_scorecard(employees, attendance, trainings)
    assert {(r["month"], r["department"]): (r["headcount"], r["trained"]) for r in report.collect()} == expected
    joins = re.findall(r"Join \w+, [^\n]*", report._jdf.queryExecution().optimizedPlan().toString())
    assert joins and not [j for j in joins if "employee_id" in j and "month" in j]  # nobody has a row per month
