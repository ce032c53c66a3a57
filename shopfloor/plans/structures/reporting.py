"""Reporting-line roll-ups: subordinates and their payroll at any depth.

Both come from ``shopfloor.operators.hierarchy.totals_below``, which adds up
the reporting tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.hierarchy import shared_team_totals
from shopfloor.sources import Tables, table_operator


@table_operator
def subordinate_counts(m: Tables, only_higher_id: bool = False) -> DataFrame:
    """Direct and indirect reports of every employee.  With ``only_higher_id``
    only subordinates whose id is above their own direct boss's id count."""
    count = F.coalesce("higher" if only_higher_id else "subordinates", F.lit(0))
    return m.employees.select("employee_id").join(shared_team_totals(m), "employee_id", "left").select(
        "employee_id", count.cast("bigint").alias("subordinates")
    )


@table_operator
def subordinate_payroll(m: Tables) -> DataFrame:
    """Total salary of every employee's direct and indirect reports."""
    return m.employees.select("employee_id").join(shared_team_totals(m), "employee_id", "left").select(
        "employee_id", F.coalesce("payroll", F.lit(0)).cast("decimal(38,2)").alias("payroll")
    )
