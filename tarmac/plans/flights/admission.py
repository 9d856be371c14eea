"""Validate and load submitted flights, rejecting past dates and dates outside the scheduled weekdays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    timestamp_add,
    when,
)

from tarmac.functions.times import (
    epoch_minute_to_timestamp,
    epoch_minute,
    iso_weekday,
    parse_date,
    parse_duration,
)
from tarmac.operators.constraints import any_null
from tarmac.operators.joins import lookup
from tarmac.operators.numbering import assign_keys
from tarmac.operators.verdicts import (
    filter_accepted,
    is_accepted,
    reject,
    filter_rejected,
)
from tarmac.plans.flights.routes import FLIGHT_LOOKUP_KEY, build_flight_lookup
from tarmac.sources.loads import LoadJob
from tarmac.sources.store import Store

# SQLSTATE and message prefixes returned to callers on rejection. The submitted date is appended to the prefix.
REJECTION_SQLSTATE = "45000"
REJECTION_MESSAGES = {
    "past_date": "Cannot register flight with past date ",
    "wrong_weekday": "Cannot register flight with incorrect weekday ",
}

STATEMENT_ABORTED = "statement_aborted"


def check_dates(submissions: DataFrame) -> DataFrame:
    """Parse ``flight_date`` into ``parsed_date`` and reject unparseable values as ``bad_date``."""
    parsed = submissions.withColumn("parsed_date", parse_date(col("flight_date")))
    return reject(parsed, "bad_date", isnotnull("flight_date") & isnull("parsed_date"))


def check_past_dates(submissions: DataFrame, as_of: Column) -> DataFrame:
    """Reject flights whose date starts before ``as_of`` as ``past_date``, including same-day flights."""
    return reject(
        submissions, "past_date", col("parsed_date").cast("timestamp_ntz") < as_of
    )


def scheduled_weekdays(df: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Add a sorted array of the scheduled ``weekdays`` for each row's flight number, or null if there are none."""
    weekday_lookup = weekdays.groupBy("flight_number").agg(
        sort_array(collect_set("weekday")).alias("weekdays")
    )
    return lookup(df, weekday_lookup, "flight_number").select(*df.columns, "weekdays")


def check_weekdays(submissions: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Reject flights on unscheduled weekdays as ``wrong_weekday``. Flight numbers with no weekdays always pass."""
    off_schedule = ~array_contains("weekdays", iso_weekday("parsed_date"))
    return reject(
        scheduled_weekdays(submissions, weekdays), "wrong_weekday", off_schedule
    ).drop("weekdays")


def check_flights(submissions: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Validate a batch or stream of submitted flights, adding ``reason``, ``sqlstate`` and ``message``.

    Each row is validated as of its own ``submitted_at``, so replays are deterministic.
    """
    checked = check_weekdays(
        check_past_dates(check_dates(submissions), col("submitted_at")), weekdays
    )
    prefix = coalesce(
        *(
            when(col("reason") == reason, text)
            for reason, text in REJECTION_MESSAGES.items()
        )
    )
    return checked.withColumns(
        {
            "sqlstate": when(prefix.isNotNull(), REJECTION_SQLSTATE),
            "message": concat(prefix, "flight_date"),
        }
    )


def admit_flights(
    submissions: DataFrame, weekdays: DataFrame, flights: DataFrame
) -> DataFrame:
    """Validate each submission independently and assign accepted rows a ``flight_code`` in ``row_id`` order."""
    return assign_keys(
        check_flights(submissions, weekdays), flights, "flight_code", ["row_id"]
    )


def admit_flight_statements(
    submissions: DataFrame, weekdays: DataFrame, flights: DataFrame
) -> DataFrame:
    """Accept or reject each statement atomically. Valid rows in a failed statement become ``statement_aborted``."""
    checked = check_flights(submissions, weekdays)
    aborted = (
        filter_rejected(checked)
        .selectExpr("statement_id", "true AS aborted")
        .distinct()
    )
    results = reject(
        lookup(checked, aborted, "statement_id"), STATEMENT_ABORTED, col("aborted")
    )
    return assign_keys(
        results.select(*checked.columns),
        flights,
        "flight_code",
        ["statement_id", "row_id"],
    )


def summarize_statement_outcomes(results: DataFrame) -> DataFrame:
    """Return each statement's row count and either its first invalid row or its first new flight code."""
    invalid_row_id = when(col("reason") != STATEMENT_ABORTED, col("row_id"))
    return results.groupBy("statement_id").agg(
        count("*").alias("row_count"),
        F.min(invalid_row_id).alias("failed_row_id"),
        min_by("reason", invalid_row_id).alias("reason"),
        F.min("flight_code").alias("first_flight_code"),
    )


def new_flights(admitted: DataFrame) -> DataFrame:
    return admitted.withColumn("flight_date", col("parsed_date"))


ADMIT_FLIGHTS = LoadJob(
    "admit_flights",
    "row_id",
    lambda batch, store: admit_flights(
        batch, store.schedule_weekdays, store.with_retired("flights")
    ),
    {"flights": new_flights},
)

ADMIT_FLIGHT_STATEMENTS = LoadJob(
    "admit_flight_statements",
    "row_id",
    lambda batch, store: admit_flight_statements(
        batch, store.schedule_weekdays, store.with_retired("flights")
    ),
    {"flights": new_flights},
)


def check_durations(scheduled: DataFrame) -> DataFrame:
    """Compute flight times from ``departure_minute`` and reject unparseable or negative durations."""
    departs = epoch_minute(parse_date(col("flight_date")), col("departure_minute"))
    timed = scheduled.withColumns(
        {
            "departure_time": epoch_minute_to_timestamp(departs),
            "duration_minutes": parse_duration(col("flight_time")),
        }
    )
    timed = timed.withColumn(
        "arrival_time", timestamp_add("MINUTE", "duration_minutes", "departure_time")
    )
    checked = reject(
        timed, "bad_flight_time", isnotnull("flight_time") & isnull("duration_minutes")
    )
    return reject(checked, "arrives_before_departure", col("duration_minutes") < 0)


def check_flight_times(submissions: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute departure and arrival times for submitted flights and validate their durations."""
    checked = check_durations(submissions.join(schedules, "flight_number", "left"))
    return checked.select(
        "row_id", "departure_time", "duration_minutes", "arrival_time", "reason"
    )


def finalize_flights(
    submissions: DataFrame,
    schedules: DataFrame,
    weekdays: DataFrame,
    seats: DataFrame,
    flights: DataFrame,
) -> DataFrame:
    """Validate required fields, flight number, date, aircraft and duration, then assign codes to valid flights."""
    null_checked = reject(
        submissions,
        "missing_field",
        any_null([*FLIGHT_LOOKUP_KEY, "aircraft_id", "flight_time"]),
    )
    scheduled = lookup(
        null_checked, schedules.withColumn("scheduled", lit(True)), "flight_number"
    )
    date_checked = check_flights(
        reject(scheduled, "unknown_number", isnull("scheduled")), weekdays
    )
    with_aircraft = lookup(
        date_checked,
        seats.selectExpr("aircraft_id", "true AS in_fleet").distinct(),
        "aircraft_id",
    )
    checked = check_durations(
        reject(with_aircraft, "unknown_aircraft", isnull("in_fleet"))
    )
    detail_columns = ("destination_airport", "departure_time", "arrival_time")
    results = checked.select(
        *null_checked.columns,
        *("parsed_date", "sqlstate", "message"),
        *(when(is_accepted(), col(name)).alias(name) for name in detail_columns),
    )
    return assign_keys(results, flights, "flight_code", ["row_id"])


FINALIZE_FLIGHTS = LoadJob(
    "finalize_flights",
    "row_id",
    lambda batch, store: finalize_flights(
        batch,
        store.flight_schedules,
        store.schedule_weekdays,
        store.aircraft_seats,
        store.with_retired("flights"),
    ),
    {"flights": new_flights},
)


def admit_late_flights(
    submissions: DataFrame, weekdays: DataFrame, flights: DataFrame
) -> DataFrame:
    """Validate flights with preassigned codes. Codes that already exist are rejected as ``primary_key``."""
    existing_codes = flights.selectExpr("flight_code", "true AS is_stored").distinct()
    checked = check_flights(submissions, weekdays).join(
        existing_codes, "flight_code", "left"
    )
    return reject(checked, "primary_key", col("is_stored")).drop("is_stored")


ADMIT_LATE_FLIGHTS = LoadJob(
    "admit_late_flights",
    "flight_code",
    lambda batch, store: admit_late_flights(
        batch, store.schedule_weekdays, store.with_retired("flights")
    ),
    {"flights": new_flights},
)


def get_latest_filings(
    submissions: DataFrame, weekdays: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return the latest valid filing per flight number and date, with the existing ``flight_code``, if any."""
    filing = struct("submitted_at", "row_id", "aircraft_id", "flight_time")
    return (
        new_flights(filter_accepted(check_flights(submissions, weekdays)))
        .where("flight_number IS NOT NULL AND flight_date IS NOT NULL")
        .groupBy(*FLIGHT_LOOKUP_KEY)
        .agg(F.max(filing).alias("filing"))
        .select(*FLIGHT_LOOKUP_KEY, "filing.*")
        .join(
            build_flight_lookup(flights).select(*FLIGHT_LOOKUP_KEY, "flight_code"),
            list(FLIGHT_LOOKUP_KEY),
            "left",
        )
    )


def upsert_refiled_flights(store: Store, submissions: DataFrame) -> DataFrame:
    """Upsert the latest filings into the flights table and return the table with each row's ``merge_action``."""
    store.require_no_pending_loads()
    existing = store.flights
    filings = get_latest_filings(submissions, store.schedule_weekdays, existing)
    filings = filings.withColumn(
        "merge_action", expr("IF(flight_code IS NULL, 'inserted', 'updated')")
    )
    filings = assign_keys(
        filings, store.with_retired("flights"), "flight_code", ["row_id"]
    )
    filings = filings.select(*existing.columns, "merge_action")
    unchanged = existing.join(filings, "flight_code", "left_anti")
    store.replace_rows("flights", unchanged.unionByName(filings.drop("merge_action")))
    actions = filings.select("flight_code", "merge_action")
    return store.flights.join(actions, "flight_code", "left").fillna(
        "kept", "merge_action"
    )
