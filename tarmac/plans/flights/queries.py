"""Entry points for flights. Writes go to ``store_dir``, or to a new scratch directory if it is omitted."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.bookings.parties import count_travellers_per_flight
from tarmac.plans.flights import (
    admission,
    connections,
    fleet,
    network,
    routes,
    schedule,
)
from tarmac.plans.seats.seat_maps import build_stored_seat_map
from tarmac.sources.store import Store
from tarmac.sources.tables import Source, open_tables

SEASON_FIRST_DAY = date(2024, 1, 15)
SEASON_LAST_DAY = date(2024, 4, 7)
JOURNEY_START = datetime(2024, 3, 4)


def flight_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's scheduled origin and destination. Flights without a schedule are excluded."""
    tables = open_tables(spark, source)
    return routes.flight_routes(tables.flights, tables.flight_schedules).selectExpr(
        "flight_code",
        *routes.FLIGHT_LOOKUP_KEY,
        "origin AS originating_airport",
        "destination AS destination_airport"
    )


def resolve_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each seat search's flight and aircraft by number and date. A ``match_count`` above 1 is ambiguous."""
    tables = open_tables(spark, source)
    resolved = routes.resolve_flights(tables.seat_requests, tables.flights)
    return resolved.select("request_id", "flight_code", "aircraft_id", "match_count")


def admit_flights(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
    strict: bool = False,
) -> DataFrame:
    """Load submitted flights that pass date and weekday validation, and quarantine the rest."""
    store = Store(spark, data_dir, store_dir)
    results = admission.ADMIT_FLIGHTS.run(store, store.flight_inserts, load, strict)
    return results.selectExpr(
        "row_id",
        "parsed_date AS flight_date",
        "reason",
        "sqlstate",
        "message",
        "flight_code",
    )


def finalize_flights(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
    strict: bool = False,
) -> DataFrame:
    """Load only submitted flights with a known flight number and aircraft and a valid date and duration."""
    store = Store(spark, data_dir, store_dir)
    results = admission.FINALIZE_FLIGHTS.run(store, store.flight_inserts, load, strict)
    return results.select(
        "row_id",
        "reason",
        "flight_code",
        "destination_airport",
        "departure_time",
        "arrival_time",
    )


def admit_flight_statements(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
) -> DataFrame:
    """Load flights atomically per statement. If any row is invalid, the whole statement is quarantined."""
    store = Store(spark, data_dir, store_dir)
    return admission.summarize_statement_outcomes(
        admission.ADMIT_FLIGHT_STATEMENTS.run(store, store.flight_inserts, load)
    )


def upsert_refiled_flights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert submitted flights by number and date, updating the aircraft and duration of existing flights."""
    store = Store(spark, data_dir, store_dir)
    return admission.upsert_refiled_flights(store, store.flight_inserts)


def check_flight_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute departure and arrival times for submitted flights and reject invalid durations."""
    tables = open_tables(spark, source)
    return admission.check_flight_times(tables.flight_inserts, tables.flight_schedules)


def flight_weekday_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check stored flights against their scheduled weekdays."""
    tables = open_tables(spark, source)
    return schedule.flight_weekday_audit(tables.flights, tables.schedule_weekdays)


def schedule_gaps(
    spark: SparkSession,
    source: Source,
    first_day: date = SEASON_FIRST_DAY,
    last_day: date = SEASON_LAST_DAY,
) -> DataFrame:
    """Find dates in the season on which a scheduled flight is missing or duplicated."""
    tables = open_tables(spark, source)
    return schedule.schedule_gaps(
        tables.schedule_weekdays, tables.flights, first_day, last_day
    )


def aircraft_rotations(spark: SparkSession, source: Source) -> DataFrame:
    """Check each aircraft's consecutive flights for time overlaps and airport mismatches."""
    return schedule.check_aircraft_rotations(
        routes.get_stored_timed_flights(open_tables(spark, source))
    )


def return_flight_options(spark: SparkSession, source: Source) -> DataFrame:
    """For each flight, find the next return flight with two adjacent vacant seats."""
    tables = open_tables(spark, source)
    return connections.return_flight_options(
        routes.get_stored_timed_flights(tables), build_stored_seat_map(tables)
    )


def flight_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Count onward flights departing 45 minutes to six hours after each arrival, and find the earliest."""
    return connections.find_flight_connections(
        routes.get_stored_timed_flights(open_tables(spark, source))
    )


def airport_reachability(spark: SparkSession, source: Source) -> DataFrame:
    """Find the minimum number of legs between airports in the schedule, and whether a return path exists."""
    return network.airport_reachability(open_tables(spark, source).flight_schedules)


def earliest_arrivals(
    spark: SparkSession, source: Source, start: datetime = JOURNEY_START
) -> DataFrame:
    """Find the earliest arrival for each airport pair using stored flights and the minimum connection time."""
    return network.earliest_arrivals(
        routes.get_stored_timed_flights(open_tables(spark, source)), start
    )


def assign_aircraft(
    spark: SparkSession,
    source: Source,
    turn_minutes: int = routes.MIN_CONNECTION_MINUTES,
    ferry_minutes: int = fleet.FERRY_MINUTES,
) -> DataFrame:
    """Assign as few aircraft as possible to the season's flights, matching capacity to passenger demand."""
    tables = open_tables(spark, source)
    flights = routes.get_stored_timed_flights(tables)
    passenger_counts = count_travellers_per_flight(tables.bookings, tables.passengers)
    return fleet.assign_aircraft(
        flights, passenger_counts, tables.aircraft_seats, turn_minutes, ferry_minutes
    )
