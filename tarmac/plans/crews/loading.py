"""Validate incoming employees and crew assignments against their table constraints and load them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tarmac.operators.constraints import (
    check_foreign_key,
    check_lengths,
    check_not_null,
    check_primary_key,
    check_unique,
)
from tarmac.operators.intervals import INTERVAL_COLUMNS, find_rejected_intervals
from tarmac.operators.joins import lookup, prefilter_by_batch, union_by_name
from tarmac.operators.numbering import assign_keys
from tarmac.operators.verdicts import filter_accepted, filter_rejected
from tarmac.plans.flights.routes import get_stored_timed_flights
from tarmac.sources.loads import LoadJob, as_offered
from tarmac.sources.schemas import STORED_TABLES
from tarmac.sources.scratch import materialize, materialize_counted
from tarmac.sources.store import Store
from tarmac.sources.tables import Tables

EMPLOYEES = STORED_TABLES["employees"]
CREWS = STORED_TABLES["flight_crews"]


def select_staff_inserts(staff_inserts: DataFrame, table: str) -> DataFrame:
    """Return the staff inserts that target ``table``, with their row and statement ids and that table's columns."""
    return staff_inserts.where(col("target_table") == table).select(
        "row_id", "statement_id", *STORED_TABLES[table].columns
    )


def load_employees(offered: DataFrame, employees: DataFrame) -> DataFrame:
    """Check not-null, length and primary key constraints, in that order, and assign ids to accepted employees."""
    validated = check_lengths(
        check_not_null(offered, EMPLOYEES.required), EMPLOYEES.widths
    )
    validated = check_primary_key(validated, employees, EMPLOYEES.key, "row_id")
    return assign_keys(validated, employees, EMPLOYEES.key, ["row_id"])


def check_crew_rows(
    offered: DataFrame, flights: DataFrame, employees: DataFrame
) -> DataFrame:
    """Check each assignment's not-null constraints and its foreign keys to flights and employees."""
    null_checked = check_not_null(offered, CREWS.required)
    return check_foreign_key(
        check_foreign_key(null_checked, flights, "flight_code"),
        employees,
        "employee_id",
    )


def assign_crews(
    offered: DataFrame, crews: DataFrame, flights: DataFrame, employees: DataFrame
) -> DataFrame:
    """Check row-level, primary key and unique constraints, in that order, and assign ids to accepted rows."""
    batch, row_count = materialize_counted(check_crew_rows(offered, flights, employees))
    validated = check_primary_key(
        batch,
        prefilter_by_batch(crews, batch, row_count, [CREWS.key]),
        CREWS.key,
        "row_id",
    )
    validated = check_unique(
        validated,
        prefilter_by_batch(crews, batch, row_count, CREWS.unique),
        CREWS.unique,
        "row_id",
    )
    return assign_keys(validated, crews, CREWS.key, ["row_id"])


def check_crew_pairs(
    offered: DataFrame, crews: DataFrame, flights: DataFrame, employees: DataFrame
) -> DataFrame:
    """Validate assignments on their (flight, employee) pair only. Supplied ids are set to null."""
    without_ids = offered.withColumn(CREWS.key, lit(None).cast("bigint"))
    batch, row_count = materialize_counted(
        check_crew_rows(without_ids, flights, employees)
    )
    return check_unique(
        batch,
        prefilter_by_batch(crews, batch, row_count, CREWS.unique),
        CREWS.unique,
        "row_id",
    )


def assign_crew_pairs(
    offered: DataFrame, crews: DataFrame, flights: DataFrame, employees: DataFrame
) -> DataFrame:
    """Generate a new id for each accepted pair, so ids do not depend on how ordered input is batched."""
    return assign_keys(
        check_crew_pairs(offered, crews, flights, employees),
        crews,
        CREWS.key,
        ["row_id"],
    )


def assign_crews_without_overlap(
    offered: DataFrame,
    crews: DataFrame,
    flights: DataFrame,
    employees: DataFrame,
    timed_flights: DataFrame,
) -> DataFrame:
    """Accept assignments in ``row_id`` order, rejecting as ``overlap`` any that overlaps a stored or accepted duty.

    Only the first row for each (flight, employee) pair is checked for overlaps. Its duplicates are rejected as
    ``unique`` if it is accepted, and otherwise inherit its rejection reason.
    """
    unique_key = list(CREWS.unique)
    validated = materialize(check_crew_pairs(offered, crews, flights, employees))
    flight_intervals = timed_flights.select("flight_code", *INTERVAL_COLUMNS)
    rejected = find_rejected_intervals(
        filter_accepted(validated).join(flight_intervals, "flight_code"),
        crews.join(flight_intervals, "flight_code"),
        "employee_id",
        "row_id",
    )
    overlapping_pairs = validated.join(rejected, "row_id").selectExpr(
        *unique_key, "true AS clashes"
    )
    results = lookup(validated, overlapping_pairs, unique_key).withColumn(
        "reason", expr("IF(clashes, 'overlap', reason)")
    )
    return assign_keys(results.select(*validated.columns), crews, CREWS.key, ["row_id"])


def make_crew_job(name: str, assign_fn: Callable[..., DataFrame]) -> LoadJob:
    """Build a load job that calls ``assign_fn`` with the incoming rows and the stored crews, flights and employees."""
    return LoadJob(
        name,
        "row_id",
        lambda offered, store: assign_fn(
            offered, store.with_retired("flight_crews"), store.flights, store.employees
        ),
        {"flight_crews": as_offered},
    )


LOAD_EMPLOYEES = LoadJob(
    "load_employees",
    "row_id",
    lambda offered, store: load_employees(offered, store.employees),
    {"employees": as_offered},
)

ASSIGN_CREWS = make_crew_job("assign_crews", assign_crews)

ASSIGN_CREW_PAIRS = make_crew_job("assign_crew_pairs", assign_crew_pairs)

ASSIGN_CREWS_WITHOUT_OVERLAP = LoadJob(
    "assign_crews_without_overlap",
    "row_id",
    lambda offered, store: assign_crews_without_overlap(
        offered,
        store.with_retired("flight_crews"),
        store.flights,
        store.employees,
        get_stored_timed_flights(store),
    ),
    {"flight_crews": as_offered},
)


def onboard_staff(store: Store, staff_inserts: DataFrame, load_name: str) -> DataFrame:
    """Load employees before crews so new hires can be assigned. Return all crew rows, flagging new assignments and hires."""
    employee_results = LOAD_EMPLOYEES.run(
        store, select_staff_inserts(staff_inserts, "employees"), load_name
    )
    crew_results = ASSIGN_CREWS.run(
        store, select_staff_inserts(staff_inserts, "flight_crews"), load_name
    )
    new_staff = filter_accepted(employee_results).selectExpr(
        "employee_id", "true AS new_employee"
    )
    staff = store.employees.join(new_staff, "employee_id", "left")
    return (
        store.flight_crews.join(
            filter_accepted(crew_results).selectExpr(
                CREWS.key, "true AS new_assignment"
            ),
            CREWS.key,
            "left",
        )
        .transform(lookup, staff, "employee_id")
        .select(
            *CREWS.columns, "last_name", "position", "new_assignment", "new_employee"
        )
        .fillna(False)
    )


def find_constraint_violations(staff_inserts: DataFrame, tables: Tables) -> DataFrame:
    """Return every constraint violation in the staff inserts, checking each constraint independently on all rows."""
    staff_inserts = materialize(staff_inserts)
    check_results = []
    for table_name in ("employees", "flight_crews"):
        table, incoming, stored = (
            STORED_TABLES[table_name],
            select_staff_inserts(staff_inserts, table_name),
            tables.with_retired(table_name),
        )
        check_results += [
            (column, check_not_null(incoming, [column])) for column in table.required
        ]
        check_results += [
            (column, check_lengths(incoming, {column: max_length}))
            for column, max_length in table.widths.items()
        ]
        for column, parent_table in table.parents.items():
            check_results.append(
                (column, check_foreign_key(incoming, tables.read(parent_table), column))
            )
        check_results.append(
            (table.key, check_primary_key(incoming, stored, table.key, "row_id"))
        )
        if table.unique:
            check_results.append(
                (
                    ",".join(table.unique),
                    check_unique(incoming, stored, table.unique, "row_id"),
                )
            )
    return union_by_name(
        filter_rejected(validated).selectExpr(
            "row_id", "reason AS violation", f"'{column}' AS column_name"
        )
        for column, validated in check_results
    )
