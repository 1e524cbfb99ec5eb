"""Reporting hierarchy traversal and team rollups at any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.attendance.measures import sum_fact_measures
from shiftlake.functions.text import is_missing
from shiftlake.operators.hierarchy import roll_up_hierarchy
from shiftlake.operators.joins import join_on
from shiftlake.runtime import checkpoint
from shiftlake.schemas import BIGINT, EMPLOYEE_ID, TOTAL_HOURS

_ATTENDANCE_METRICS = ("punches", "hours", "late_arrivals", "overtime_punches")


def manager_chain(employees: DataFrame) -> DataFrame:
    """Return the root and depth of each employee's reporting line.

    ``outcome`` is 'top' if the root has no manager, 'missing_manager' if the root's manager ID
    matches no employee, or 'cycle' if the line never reaches a root.
    """
    hierarchy = roll_up_hierarchy(_links(employees).drop("is_active"))
    roots = hierarchy.filter(F.col("depth") == 0).select(
        "root",
        F.when(F.col("names_manager"), "missing_manager")
        .otherwise("top")
        .alias("outcome"),
    )
    return join_on(hierarchy, roots, ["root"], "left").select(
        F.col("node").alias(EMPLOYEE_ID),
        F.coalesce("outcome", F.lit("cycle")).alias("outcome"),
        F.col("root").alias("top_employee_id"),
        "depth",
    )


def manager_team_attendance(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Aggregate team size and attendance over each manager's direct and indirect reports.

    Employees whose reporting line contains a cycle are excluded.
    """
    employee_totals = attendance.groupBy(F.col(EMPLOYEE_ID).alias("node")).agg(
        *sum_fact_measures(*_ATTENDANCE_METRICS)
    )
    metrics = {
        "team_size": F.lit(1).cast(BIGINT),
        "active_team_size": F.col("is_active").eqNullSafe(True).cast(BIGINT),
        **{name: F.zeroifnull(name) for name in _ATTENDANCE_METRICS},
    }
    nodes = join_on(_links(employees), employee_totals, ["node"], "left").withColumns(
        metrics
    )
    teams = roll_up_hierarchy(
        nodes.select("node", "parent", *metrics, F.struct(*metrics).alias("own")),
        list(metrics),
    )

    rooted_nodes = teams.filter(F.col("root").isNotNull())
    by_manager = rooted_nodes.groupBy(F.col("parent").alias("node"))
    direct_report_counts = by_manager.agg(F.count("*").alias("direct_reports"))
    return (
        join_on(rooted_nodes, direct_report_counts, ["node"])
        .select(
            F.col("node").alias("manager_employee_id"),
            "direct_reports",
            *((F.col(name) - F.col(f"own.{name}")).alias(name) for name in metrics),
        )
        .withColumn("hours", F.col("hours").cast(TOTAL_HOURS))
    )


def _links(employees: DataFrame) -> DataFrame:
    """Return the adjacency list of employees (``node``) and their managers (``parent``).

    ``parent`` is null if the manager ID is missing or matches no employee.
    """
    nodes = checkpoint(
        employees.filter(~is_missing(F.col(EMPLOYEE_ID))).select(
            F.col(EMPLOYEE_ID).alias("node"), "manager_employee_id", "is_active"
        )
    )
    managers = nodes.selectExpr("node AS manager_employee_id", "node AS parent")
    has_manager_id = ~is_missing(F.col("manager_employee_id"))
    return join_on(nodes, managers, ["manager_employee_id"], "left").select(
        "node", "parent", "is_active", has_manager_id.alias("names_manager")
    )
