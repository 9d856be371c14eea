"""Reports on the stored crews: composition, duties per employee, and cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    row_number,
    struct,
)

from tarmac.functions.times import MINUTES_PER_DAY, epoch_minute_to_timestamp
from tarmac.operators.intervals import INTERVAL_COLUMNS, find_overlapping_pairs
from tarmac.operators.joins import lookup
from tarmac.operators.medians import exact_median
from tarmac.operators.timelines import aggregate_as_of
from tarmac.plans.crews.roles import REQUIRED_CREW_BY_ROLE, with_role
from tarmac.plans.flights.routes import MIN_CONNECTION_MINUTES, with_previous_flight
from tarmac.sources.scratch import materialize

_ROLE_COUNT_COLUMNS = {
    "captain": "captains",
    "first officer": "first_officers",
    "cabin crew": "cabin_crew",
}


def duties(crews: DataFrame, timed_flights: DataFrame) -> DataFrame:
    """Join crew assignments to timed flights to add ``departs`` and ``arrives``."""
    return crews.join(timed_flights, "flight_code").select(
        "employee_id", "flight_code", *INTERVAL_COLUMNS
    )


def check_crew_composition(
    flights: DataFrame, crews: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count each flight's crew by role and classify it as ``no_crew``, ``short``, ``complete`` or ``excess``."""
    role_counts = (
        crews.join(with_role(employees), "employee_id", "left")
        .groupBy("flight_code")
        .agg(
            count("*").alias("everyone"),
            *(
                expr(f"count_if(crew_role = '{role}') AS {column}")
                for role, column in _ROLE_COUNT_COLUMNS.items()
            ),
        )
    )
    understaffed_sql = " OR ".join(
        f"{column} < {REQUIRED_CREW_BY_ROLE[role]}"
        for role, column in _ROLE_COUNT_COLUMNS.items()
    )
    return (
        flights.select("flight_code")
        .join(role_counts, "flight_code", "left")
        .fillna(0)
        .selectExpr(
            "flight_code",
            *_ROLE_COUNT_COLUMNS.values(),
            f"everyone - {' - '.join(_ROLE_COUNT_COLUMNS.values())} AS other_staff",
            f"""CASE WHEN everyone = 0 THEN 'no_crew'
                     WHEN {understaffed_sql} THEN 'short'
                     WHEN everyone = {sum(REQUIRED_CREW_BY_ROLE.values())} THEN 'complete'
                     ELSE 'excess' END AS verdict""",
        )
    )


def find_crew_overlaps(crews: DataFrame, timed_flights: DataFrame) -> DataFrame:
    """Return each pair of overlapping flights assigned to the same employee, with the lower flight code first."""
    assignments = crews.select("employee_id", "flight_code").distinct()
    return find_overlapping_pairs(
        duties(assignments, timed_flights), ["employee_id"], "flight_code"
    ).selectExpr(
        "employee_id",
        "least(earlier, later) AS first_flight",
        "greatest(earlier, later) AS second_flight",
        "overlap_minutes",
    )


def crew_rosters(crews: DataFrame, timed_flights: DataFrame) -> DataFrame:
    """Number each employee's duties, adding the preceding rest time and a rolling 7-day total of minutes flown.

    Running totals are computed over one row per employee and departure minute, so the date range bounds the window
    partition size. A second window breaks ties between duties that depart in the same minute.
    """
    crew_duties = duties(crews, timed_flights)
    departure_key = ["employee_id", "departs"]
    window = Window.partitionBy("employee_id").orderBy("departs")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    minutes_before_week = F.sum("minutes").over(
        window.rangeBetween(Window.unboundedPreceding, -7 * MINUTES_PER_DAY)
    )
    running_totals = (
        crew_duties.groupBy(*departure_key)
        .agg(
            count("*").alias("duties"),
            F.max("arrives").alias("lands"),
            expr("sum(arrives - departs) AS minutes"),
        )
        .select(
            *departure_key,
            coalesce(F.sum("duties").over(preceding_window), lit(0)).alias(
                "duties_before"
            ),
            F.max("lands").over(preceding_window).alias("landed"),
            (
                F.sum("minutes").over(window) - coalesce(minutes_before_week, lit(0))
            ).alias("minutes_7_days"),
        )
    )
    tie_window = Window.partitionBy(*departure_key).orderBy("flight_code")
    last_arrival = greatest(
        "landed",
        F.max("arrives").over(tie_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return lookup(crew_duties, running_totals, departure_key, "inner").select(
        "employee_id",
        "flight_code",
        (col("duties_before") + row_number().over(tie_window)).alias("duty_number"),
        epoch_minute_to_timestamp("departs").alias("departure_time"),
        epoch_minute_to_timestamp("arrives").alias("arrival_time"),
        (col("departs") - last_arrival).alias("rest_minutes"),
        "minutes_7_days",
    )


def plan_crew_positioning(crews: DataFrame, timed_flights: DataFrame) -> DataFrame:
    """Find a positioning flight for each duty that starts at a different airport from where the previous one ended.

    ``positioning_flight`` is the earliest-arriving direct flight, or null if none meets the minimum connection time
    at both ends.
    """
    crew_duties = (
        crews.select("employee_id", "flight_code")
        .distinct()
        .join(timed_flights, "flight_code")
    )
    out_of_position = materialize(
        with_previous_flight(crew_duties, "employee_id")
        .where("origin != landed_at")
        .withColumn("minute", col("landed") + MIN_CONNECTION_MINUTES)
    )
    route_key = ["landed_at", "origin"]
    candidate_flights = (
        timed_flights.selectExpr(
            "origin AS landed_at",
            "destination AS origin",
            "departs AS minute",
            "arrives",
            "flight_code",
        )
        .groupBy(*route_key, "minute")
        .agg(F.min(struct("arrives", "flight_code")).alias("ride"))
    )
    earliest_arrivals = aggregate_as_of(
        out_of_position, candidate_flights, route_key, ahead=True, ride=F.min("ride")
    )
    return lookup(
        out_of_position, earliest_arrivals, [*route_key, "minute"]
    ).selectExpr(
        "employee_id",
        "flight_code",
        "previous_flight",
        "landed_at",
        "origin AS needed_at",
        "departs - landed AS minutes_between",
        f"IF(ride.arrives + {MIN_CONNECTION_MINUTES} <= departs, ride.flight_code, NULL) AS positioning_flight",
    )


def compute_crew_cost_per_flight(
    crews: DataFrame, timed_flights: DataFrame, employees: DataFrame
) -> DataFrame:
    """Prorate each monthly salary across the employee's flights in that month by duration, and sum it per flight."""
    flights = timed_flights.selectExpr(
        "flight_code",
        "trunc(flight_date, 'month') AS month",
        "arrives - departs AS minutes",
    )
    assignments = crews.join(flights, "flight_code")
    monthly_minutes = assignments.groupBy("employee_id", "month").agg(
        F.sum("minutes").alias("month_minutes")
    )
    costs = (
        lookup(
            assignments,
            monthly_minutes.join(employees, "employee_id"),
            ["employee_id", "month"],
            "inner",
        )
        .groupBy("flight_code")
        .agg(
            count("*").alias("crew_count"),
            expr("sum(salary * minutes / month_minutes) AS crew_cost"),
        )
    )
    return flights.select("flight_code").join(costs, "flight_code", "left").fillna(0)


def summarize_payroll_by_position(employees: DataFrame, crews: DataFrame) -> DataFrame:
    """Aggregate headcount, salaries and assignments per role. A null or empty position counts as ``unknown``."""
    staff = with_role(employees).withColumn(
        "crew_role", expr("coalesce(nullif(crew_role, ''), 'unknown')")
    )
    assignment_counts = crews.groupBy("employee_id").agg(
        count("*").alias("assignments")
    )
    payroll_cols = [
        "employee_count",
        "total_salary",
        "min_salary",
        "max_salary",
        "median_salary",
    ]
    return (
        staff.join(assignment_counts, "employee_id", "left")
        .groupBy("crew_role")
        .agg(
            count("*").alias("employee_count"),
            F.sum("salary").alias("total_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            expr("coalesce(sum(assignments), 0) AS assignment_count"),
            expr("count_if(assignments IS NULL) AS unassigned_count"),
        )
        .join(
            exact_median(staff, "crew_role", "salary", "median_salary"),
            "crew_role",
            "left",
        )
        .select("crew_role", *payroll_cols, "assignment_count", "unassigned_count")
    )
