"""Entry points for staff jobs. Jobs that write take an optional ``store_dir`` and default to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.times import MINUTES_PER_DAY
from tarmac.plans.crews import (
    duties,
    loading,
    planning,
    releases,
    statements,
    vacancies,
)
from tarmac.plans.crews.loading import select_staff_inserts
from tarmac.plans.flights.routes import MIN_CONNECTION_MINUTES, get_stored_timed_flights
from tarmac.sources.store import Store
from tarmac.sources.tables import Source, open_tables


def load_employees(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
    strict: bool = False,
) -> DataFrame:
    """Load new employees, enforcing not-null, length and primary key constraints, and assign their ids."""
    store = Store(spark, data_dir, store_dir)
    results = loading.LOAD_EMPLOYEES.run(
        store, select_staff_inserts(store.staff_inserts, "employees"), load, strict
    )
    return results.selectExpr(
        "row_id", "reason", "IF(reason IS NULL, employee_id, NULL) AS employee_id"
    )


def assign_crews(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
    strict: bool = False,
) -> DataFrame:
    """Assign employees to flights, enforcing not-null, foreign key, primary key and unique constraints."""
    store = Store(spark, data_dir, store_dir)
    results = loading.ASSIGN_CREWS.run(
        store, select_staff_inserts(store.staff_inserts, "flight_crews"), load, strict
    )
    return results.selectExpr(
        "row_id", "reason", "IF(reason IS NULL, flight_crew_id, NULL) AS flight_crew_id"
    )


def assign_crew_statements(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
) -> DataFrame:
    """Apply each crew insert statement atomically, storing either all of its rows or none."""
    store = Store(spark, data_dir, store_dir)
    results = statements.ASSIGN_CREW_STATEMENTS.run(
        store, select_staff_inserts(store.staff_inserts, "flight_crews"), load
    )
    return (
        results.groupBy("statement_id", "reason")
        .count()
        .selectExpr("statement_id", "count AS row_count", "reason")
    )


def assign_crews_without_overlap(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
) -> DataFrame:
    """Accept crew assignments in order, rejecting any that would put an employee on overlapping flights."""
    store = Store(spark, data_dir, store_dir)
    incoming = select_staff_inserts(store.staff_inserts, "flight_crews")
    return loading.ASSIGN_CREWS_WITHOUT_OVERLAP.run(store, incoming, load).select(
        "row_id", "reason"
    )


def onboard_staff(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
) -> DataFrame:
    """Initialize both staff tables, load new employees, then assign existing and new employees to flights."""
    store = Store(spark, data_dir, store_dir)
    store.copy_tables("employees", "flight_crews")
    return loading.onboard_staff(store, store.staff_inserts, load)


def staff_constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List every constraint violation for each incoming staff row, so that producers can fix them all at once."""
    tables = open_tables(spark, source)
    return loading.find_constraint_violations(tables.staff_inserts, tables)


def crew_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find every case of an employee assigned to two overlapping flights."""
    tables = open_tables(spark, source)
    return duties.find_crew_overlaps(
        tables.flight_crews, get_stored_timed_flights(tables)
    )


def crew_composition(spark: SparkSession, source: Source) -> DataFrame:
    """Check each flight's crew against one captain, one first officer and ten cabin crew."""
    tables = open_tables(spark, source)
    return duties.check_crew_composition(
        tables.flights, tables.flight_crews, tables.employees
    )


def crew_rosters(spark: SparkSession, source: Source) -> DataFrame:
    """List each employee's flights chronologically, with the preceding rest and the trailing week's flight time."""
    tables = open_tables(spark, source)
    return duties.crew_rosters(tables.flight_crews, get_stored_timed_flights(tables))


def crew_positioning(spark: SparkSession, source: Source) -> DataFrame:
    """Find employees rostered from an airport other than where they last landed, and a positioning flight for each."""
    tables = open_tables(spark, source)
    return duties.plan_crew_positioning(
        tables.flight_crews, get_stored_timed_flights(tables)
    )


def crew_cost_per_flight(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each flight's crew cost by allocating employees' monthly salaries across the flights they worked."""
    tables = open_tables(spark, source)
    return duties.compute_crew_cost_per_flight(
        tables.flight_crews, get_stored_timed_flights(tables), tables.employees
    )


def payroll_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize headcount, pay and flight assignments by position."""
    tables = open_tables(spark, source)
    return duties.summarize_payroll_by_position(tables.employees, tables.flight_crews)


def free_crew_per_flight(spark: SparkSession, source: Source) -> DataFrame:
    """For each understaffed flight and role, count the available employees and identify the lowest-paid one."""
    tables = open_tables(spark, source)
    return vacancies.count_free_crew_per_flight(
        get_stored_timed_flights(tables), tables.flight_crews, tables.employees
    )


def fill_crew_vacancies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "season",
) -> DataFrame:
    """Fill vacancies on understaffed flights without creating overlaps, and store the assignments."""
    store = Store(spark, data_dir, store_dir)
    results = vacancies.FILL_CREW_VACANCIES.run(
        store, get_stored_timed_flights(store), load
    )
    return results.select("flight_code", "crew_role", "vacancy_number", "employee_id")


def plan_crew_rosters(
    spark: SparkSession,
    source: Source,
    rest_minutes: int = MIN_CONNECTION_MINUTES,
    daily_rest_minutes: int = planning.DAILY_REST_MINUTES,
) -> DataFrame:
    """Plan low-cost, balanced season rosters from scratch, with every crew departing from its last arrival airport."""
    tables = open_tables(spark, source)
    return planning.plan_crew_rosters(
        get_stored_timed_flights(tables),
        tables.employees,
        rest_minutes,
        daily_rest_minutes,
    )


def release_crew_overlaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove assignments until no employee has overlapping flights, minimizing the flight time lost."""
    return releases.release_crew_overlaps(Store(spark, data_dir, store_dir))
