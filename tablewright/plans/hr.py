"""Staffing, payroll and orphan record reports for employees, departments and salaries.

Referential integrity is not enforced: a department or manager ID may be null or unmatched, and
an employee may have zero or more salary rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc_nulls_last,
    lag,
    lead,
    lit,
)

from tablewright.functions.columns import typed_null
from tablewright.functions.numbers import rounded_ratio, total
from tablewright.operators.cleaning import deduplicate_keep_last
from tablewright.operators.hierarchy import sum_descendants, resolve_roots
from tablewright.operators.joins import left_join_one_to_many
from tablewright.sources.exports import export_reports
from tablewright.sources.inputs import read_inputs
from tablewright.sources.schemas import DEPARTMENTS, EMPLOYEES, SALARIES

STAFF_COLUMNS = ["employee_id", "employee_name", "department_id", "department_name"]


def get_employees_with_valid_department(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return employees with a matching department, including the department name."""
    return employees.join(departments, "department_id").select(*STAFF_COLUMNS)


def with_department_name(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Left join employees to departments to add the department name."""
    return employees.join(departments, "department_id", "left").select(*STAFF_COLUMNS)


def find_employees_without_valid_department(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return employees whose ``department_id`` is null or has no matching department."""
    orphans = employees.join(departments, "department_id", "left_anti")
    return orphans.withColumn("department_name", typed_null("string")).select(
        *STAFF_COLUMNS
    )


def find_empty_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return departments with no employees."""
    staffed_department_ids = employees.select("department_id").distinct()
    return departments.join(
        staffed_department_ids, "department_id", "left_anti"
    ).select(
        "department_id",
        "department_name",
        typed_null("bigint").alias("employee_id"),
        typed_null("string").alias("employee_name"),
    )


def with_salaries(
    employees: DataFrame, departments: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Join employees to departments and salaries, with one row per salary or one if there is none."""
    staff = with_department_name(employees, departments).drop("department_id")
    return left_join_one_to_many(staff, salaries, ["employee_id"])


def find_employees_without_salary(
    employees: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Return employees with no salary records."""
    ids_with_salary = salaries.select("employee_id").distinct()
    unmatched = employees.join(ids_with_salary, "employee_id", "left_anti")
    return unmatched.select(
        "employee_id", "employee_name", typed_null("bigint").alias("salary")
    )


def with_manager(employees: DataFrame) -> DataFrame:
    """Self-join employees to add the name of each employee's direct manager."""
    managers = employees.select("employee_id", "employee_name").toDF(
        "manager_id", "manager_name"
    )
    joined = employees.join(managers, "manager_id", "left")
    return joined.select("employee_id", "employee_name", "manager_id", "manager_name")


def average_salary_by_department(
    employees: DataFrame, departments: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Compute the ``with_salaries`` row count and mean salary per department, highest mean first.

    Salaries are pre-aggregated per employee to avoid join fan-out.
    """
    salary_totals = salaries.groupBy("employee_id").agg(
        count("*").alias("records"),
        count("salary").alias("amounts"),
        F.sum("salary").alias("paid"),
    )
    department_totals = (
        employees.join(salary_totals, "employee_id", "left")
        .groupBy("department_id")
        .agg(
            F.sum(coalesce("records", lit(1))).alias("records"),
            F.sum("amounts").alias("amounts"),
            F.sum("paid").alias("paid"),
        )
    )
    return (
        department_totals.join(departments, "department_id", "left")
        .groupBy("department_name")
        .agg(
            F.sum("records").alias("total_employees"),
            rounded_ratio(F.sum("paid"), F.sum("amounts")).alias("avg_salary"),
        )
        .orderBy(desc_nulls_last("avg_salary"), "department_name")
    )


def get_current_salaries(salaries: DataFrame, as_of: date) -> DataFrame:
    """Return each employee's latest salary effective on ``as_of``, breaking ties by highest amount."""
    candidates = salaries.filter(
        col("salary").isNotNull() & (col("effective_date") <= as_of)
    )
    return deduplicate_keep_last(
        candidates, ["employee_id"], ["effective_date", "salary"]
    ).drop("effective_date")


def build_salary_periods(salaries: DataFrame) -> DataFrame:
    """Build each employee's salary history with inclusive ``valid_from`` and ``valid_until`` dates.

    Only the highest salary per effective date is kept, limiting window partitions to one row per day.
    """
    salary_history = (
        salaries.dropna(subset=["salary", "effective_date"])
        .groupBy("employee_id", col("effective_date").alias("valid_from"))
        .agg(F.max("salary").alias("salary"))
    )
    window = Window.partitionBy("employee_id").orderBy("valid_from")
    return salary_history.select(
        "employee_id",
        "valid_from",
        date_sub(lead("valid_from").over(window), 1).alias("valid_until"),
        "salary",
        (col("salary") - lag("salary").over(window)).alias("salary_change"),
    )


def compute_current_payroll(
    employees: DataFrame, departments: DataFrame, salaries: DataFrame, as_of: date
) -> DataFrame:
    """Compute headcount and payroll per department from the salaries effective on ``as_of``."""
    return (
        employees.join(get_current_salaries(salaries, as_of), "employee_id", "left")
        .join(departments, "department_id", "left")
        .groupBy("department_name")
        .agg(
            count("*").alias("headcount"),
            count("salary").alias("paid_employees"),
            total("salary").alias("payroll"),
            avg("salary").alias("avg_salary"),
        )
    )


def resolve_reporting_chains(employees: DataFrame) -> DataFrame:
    """Resolve each employee's top-level manager and depth in the reporting hierarchy."""
    chains = resolve_roots(
        employees.select("employee_id", "manager_id").toDF("id", "parent")
    )
    return chains.toDF("employee_id", "chain_status", "top_employee_id", "depth")


def roll_up_by_manager(
    employees: DataFrame, salaries: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate headcount and payroll across each manager's direct and indirect reports."""
    staff = employees.join(get_current_salaries(salaries, as_of), "employee_id", "left")
    nodes = staff.select("employee_id", "manager_id", "salary").toDF(
        "id", "parent", "weight"
    )
    descendant_totals = sum_descendants(nodes).toDF(
        "employee_id", "total_reports", "reports_payroll"
    )
    direct_report_counts = (
        employees.filter(col("manager_id") != col("employee_id"))
        .groupBy(col("manager_id").alias("employee_id"))
        .agg(count("*").alias("direct_reports"))
    )
    return direct_report_counts.join(
        descendant_totals.filter(col("total_reports") > 0), "employee_id"
    )


def run_reports(
    spark: SparkSession,
    employees_path: str,
    departments_path: str,
    salaries_path: str,
    output_dir: str,
    salary_type: str = "bigint",
) -> DataFrame:
    """Register employees, departments and salaries as temp views and export eight CSV reports.

    For salaries with cents, pass a ``salary_type`` such as ``decimal(18,2)``.
    """
    employees, departments, salaries = read_inputs(
        spark,
        (employees_path, EMPLOYEES),
        (departments_path, DEPARTMENTS),
        (salaries_path, SALARIES.with_columns(salary=salary_type)),
    )
    employees.createOrReplaceTempView("employees")
    departments.createOrReplaceTempView("departments")
    salaries.createOrReplaceTempView("salaries")

    reports = {
        "employees_with_valid_department": get_employees_with_valid_department(
            employees, departments
        ),
        "employees_with_any_department": with_department_name(employees, departments),
        "employees_without_valid_department": find_employees_without_valid_department(
            employees, departments
        ),
        "departments_without_employees": find_empty_departments(employees, departments),
        "employees_departments_salaries": with_salaries(
            employees, departments, salaries
        ),
        "employees_without_salary": find_employees_without_salary(employees, salaries),
        "employees_with_manager": with_manager(employees),
        "avg_salary_by_department": average_salary_by_department(
            employees, departments, salaries
        ),
    }
    return export_reports(spark, output_dir, reports).select("report", "row_count")


def run_organisation(
    spark: SparkSession,
    employees_path: str,
    departments_path: str,
    salaries_path: str,
    as_of: date,
    output_dir: str,
) -> DataFrame:
    """Export reporting chains, plus headcount and payroll by manager and department on ``as_of``."""
    employees, departments, salaries = read_inputs(
        spark,
        (employees_path, EMPLOYEES),
        (departments_path, DEPARTMENTS),
        (salaries_path, SALARIES),
    )
    reports = {
        "employee_reporting_chain": resolve_reporting_chains(employees),
        "manager_org_rollup": roll_up_by_manager(employees, salaries, as_of),
        "department_current_payroll": compute_current_payroll(
            employees, departments, salaries, as_of
        ),
    }
    return export_reports(spark, output_dir, reports).select("report", "row_count")
