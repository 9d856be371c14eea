"""Crew requirements per flight and the mapping from employee positions to crew roles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, trim

# Required headcount per role on each flight.
REQUIRED_CREW_BY_ROLE = {"captain": 1, "first officer": 1, "cabin crew": 10}


def with_role(employees: DataFrame) -> DataFrame:
    """Add ``crew_role``: the free-text position, trimmed and lowercased."""
    return employees.withColumn("crew_role", lower(trim("position")))


def filter_flying_staff(employees: DataFrame) -> DataFrame:
    """Return the employees who hold one of the required crew roles."""
    return (
        with_role(employees)
        .where(col("crew_role").isin(*REQUIRED_CREW_BY_ROLE))
        .select("employee_id", "crew_role", "salary")
    )


def with_crew_requirements(df: DataFrame) -> DataFrame:
    """Expand each row into one row per required ``crew_role``, with its headcount in ``needed``."""
    stack_args = ", ".join(
        f"'{role}', {headcount}" for role, headcount in REQUIRED_CREW_BY_ROLE.items()
    )
    return df.selectExpr(
        "*", f"stack({len(REQUIRED_CREW_BY_ROLE)}, {stack_args}) AS (crew_role, needed)"
    )
