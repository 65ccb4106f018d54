"""Queries over ``employees`` and ``salaries``, using ``nation`` as the departments table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import hr
from tablewright.queries.sql_fragments import rounded_ratio, union_all
from tablewright.scratch import scratch_path
from tablewright.sources.data_folder import load_table, table_path
from tablewright.sources.schemas import DEPARTMENTS, EMPLOYEES, NATION, SALARIES

PAYROLL_DATE = date(2024, 12, 31)

_CURRENT_SALARIES = f"""(
    SELECT DISTINCT ON (employee_id) employee_id, salary
    FROM salaries
    WHERE salary IS NOT NULL AND effective_date <= DATE '{PAYROLL_DATE}'
    ORDER BY effective_date DESC, salary DESC
)"""


def _load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, EMPLOYEES)


def _load_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, SALARIES)


def _load_employees_and_departments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the employees and departments tables."""
    departments = load_table(spark, data_dir, NATION).toDF(*DEPARTMENTS.columns)
    return _load_employees(spark, data_dir), departments


def employees_with_valid_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees that have a matching department, with the department name."""
    return hr.get_employees_with_valid_department(
        *_load_employees_and_departments(spark, data_dir)
    )


EMPLOYEES_WITH_VALID_DEPARTMENT_SQL = """
    SELECT employee_id, employee_name, department_id, n_name AS department_name
    FROM employees JOIN nation ON n_nationkey = department_id
"""


def employees_with_any_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees with their department name, or null if there is no match."""
    return hr.with_department_name(*_load_employees_and_departments(spark, data_dir))


EMPLOYEES_WITH_ANY_DEPARTMENT_SQL = """
    SELECT employee_id, employee_name, department_id, n_name AS department_name
    FROM employees LEFT JOIN nation ON n_nationkey = department_id
"""


def employees_without_valid_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose department ID is null or matches no department."""
    return hr.find_employees_without_valid_department(
        *_load_employees_and_departments(spark, data_dir)
    )


EMPLOYEES_WITHOUT_VALID_DEPARTMENT_SQL = """
    SELECT employee_id, employee_name, department_id, NULL::VARCHAR AS department_name
    FROM employees ANTI JOIN nation ON n_nationkey = department_id
"""


def departments_without_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments that have no employees."""
    return hr.find_empty_departments(*_load_employees_and_departments(spark, data_dir))


DEPARTMENTS_WITHOUT_EMPLOYEES_SQL = """
    SELECT n_nationkey::BIGINT AS department_id, n_name AS department_name,
           NULL::BIGINT AS employee_id, NULL::VARCHAR AS employee_name
    FROM nation ANTI JOIN employees ON n_nationkey = employees.department_id
"""


def employees_departments_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees with their department and full salary history."""
    return hr.with_salaries(
        *_load_employees_and_departments(spark, data_dir),
        _load_salaries(spark, data_dir),
    )


EMPLOYEES_DEPARTMENTS_SALARIES_SQL = f"""
    SELECT * EXCLUDE (department_id)
    FROM ({EMPLOYEES_WITH_ANY_DEPARTMENT_SQL}) LEFT JOIN salaries USING (employee_id)
"""


def employees_without_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees that have no salary record."""
    return hr.find_employees_without_salary(
        _load_employees(spark, data_dir), _load_salaries(spark, data_dir)
    )


EMPLOYEES_WITHOUT_SALARY_SQL = """
    SELECT employee_id, employee_name, NULL::BIGINT AS salary
    FROM employees ANTI JOIN salaries USING (employee_id)
"""


def employees_with_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees with their direct manager's name."""
    return hr.with_manager(_load_employees(spark, data_dir))


EMPLOYEES_WITH_MANAGER_SQL = """
    SELECT employee_id, employee_name, manager_id,
           (SELECT boss.employee_name FROM employees boss WHERE boss.employee_id = own.manager_id)
               AS manager_name
    FROM employees own
"""


def avg_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and average salary per department, highest average first."""
    return hr.average_salary_by_department(
        *_load_employees_and_departments(spark, data_dir),
        _load_salaries(spark, data_dir),
    )


AVG_SALARY_BY_DEPARTMENT_SQL = f"""
    SELECT department_name,
           count(*) AS total_employees,
           {rounded_ratio("sum(salary)", "count(salary)")} AS avg_salary
    FROM ({EMPLOYEES_DEPARTMENTS_SALARIES_SQL})
    GROUP BY department_name
"""


def department_current_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and payroll per department as of ``PAYROLL_DATE``."""
    return hr.compute_current_payroll(
        *_load_employees_and_departments(spark, data_dir),
        _load_salaries(spark, data_dir),
        PAYROLL_DATE,
    )


DEPARTMENT_CURRENT_PAYROLL_SQL = f"""
    SELECT department_name,
           count(*) AS headcount,
           count(salary) AS paid_employees,
           coalesce(sum(salary), 0)::BIGINT AS payroll,
           avg(salary) AS avg_salary
    FROM ({EMPLOYEES_WITH_ANY_DEPARTMENT_SQL}) LEFT JOIN {_CURRENT_SALARIES} USING (employee_id)
    GROUP BY department_name
"""


def employee_salary_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build non-overlapping salary periods per employee, with the change from the prior period."""
    return hr.build_salary_periods(_load_salaries(spark, data_dir))


EMPLOYEE_SALARY_PERIODS_SQL = """
    WITH settings AS (
        SELECT DISTINCT ON (employee_id, effective_date) * FROM salaries
        WHERE salary IS NOT NULL AND effective_date IS NOT NULL
        ORDER BY salary DESC
    )
    SELECT this.employee_id, this.effective_date AS valid_from,
           later.effective_date - 1 AS valid_until,
           this.salary, this.salary - earlier.salary AS salary_change
    FROM settings this
    ASOF LEFT JOIN settings later
        ON later.employee_id = this.employee_id AND this.effective_date < later.effective_date
    ASOF LEFT JOIN settings earlier
        ON earlier.employee_id = this.employee_id AND this.effective_date > earlier.effective_date
"""


def employee_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's reporting chain depth and status (complete, broken or cycle)."""
    return hr.resolve_reporting_chains(_load_employees(spark, data_dir))


EMPLOYEE_REPORTING_CHAIN_SQL = """
    WITH RECURSIVE downward AS (
        SELECT employee_id, employee_id AS top_employee_id, 0::BIGINT AS depth,
               CASE WHEN manager_id IS NULL THEN 'complete' ELSE 'broken' END AS status
        FROM employees
        WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM employees)
        UNION ALL
        SELECT report.employee_id, top_employee_id, depth + 1, status
        FROM downward JOIN employees report ON report.manager_id = downward.employee_id
    )
    SELECT employee_id, coalesce(status, 'cycle') AS chain_status, top_employee_id, depth
    FROM employees LEFT JOIN downward USING (employee_id)
"""


def manager_org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and payroll across each manager's direct and indirect reports."""
    salaries = _load_salaries(spark, data_dir)
    return hr.roll_up_by_manager(
        _load_employees(spark, data_dir), salaries, PAYROLL_DATE
    )


MANAGER_ORG_ROLLUP_SQL = f"""
    WITH RECURSIVE upward AS (
        SELECT employee_id, manager_id AS direct, manager_id AS boss FROM employees
        UNION
        SELECT upward.employee_id, direct, above.manager_id
        FROM upward JOIN employees above ON above.employee_id = upward.boss
    )
    SELECT boss AS employee_id,
           count(*) FILTER (direct = boss) AS direct_reports,
           count(*) AS total_reports,
           coalesce(sum(salary), 0)::BIGINT AS reports_payroll
    FROM upward LEFT JOIN {_CURRENT_SALARIES} USING (employee_id)
    WHERE boss <> upward.employee_id AND boss IN (SELECT employee_id FROM employees)
    GROUP BY boss
"""


def hr_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight HR reports and return their row counts."""
    input_paths = [
        table_path(data_dir, schema) for schema in (EMPLOYEES, NATION, SALARIES)
    ]
    return hr.run_reports(spark, *input_paths, scratch_path(spark, "hr"))


HR_REPORTS_JOB_SQL = union_all(
    f"SELECT '{report}' AS report, count(*) AS row_count FROM ({report_sql})"
    for report, report_sql in {
        "employees_with_valid_department": EMPLOYEES_WITH_VALID_DEPARTMENT_SQL,
        "employees_with_any_department": EMPLOYEES_WITH_ANY_DEPARTMENT_SQL,
        "employees_without_valid_department": EMPLOYEES_WITHOUT_VALID_DEPARTMENT_SQL,
        "departments_without_employees": DEPARTMENTS_WITHOUT_EMPLOYEES_SQL,
        "employees_departments_salaries": EMPLOYEES_DEPARTMENTS_SALARIES_SQL,
        "employees_without_salary": EMPLOYEES_WITHOUT_SALARY_SQL,
        "employees_with_manager": EMPLOYEES_WITH_MANAGER_SQL,
        "avg_salary_by_department": AVG_SALARY_BY_DEPARTMENT_SQL,
    }.items()
)
