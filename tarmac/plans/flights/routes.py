"""Flight routes, departure and arrival times, and flight lookup by number and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tarmac.functions.times import epoch_minute, parse_duration
from tarmac.operators.joins import lookup
from tarmac.operators.numbering import with_lag_columns
from tarmac.sources.tables import Tables

ROUTE_KEY = ("origin", "destination")
FLIGHT_LOOKUP_KEY = ("flight_number", "flight_date")

# Minimum time that passengers or crew need between an arrival and their next departure.
MIN_CONNECTION_MINUTES = 45


def flight_routes(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Inner join flights to their schedules, adding ``origin``, ``destination`` and ``departure_minute``."""
    routes = schedules.withColumnsRenamed(
        {"originating_airport": "origin", "destination_airport": "destination"}
    )
    return flights.join(routes, "flight_number")


def filter_complete_routes(routes: DataFrame) -> DataFrame:
    return routes.where("origin IS NOT NULL AND destination IS NOT NULL")


def timed_flights(flights: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return flights with a known departure and positive duration. ``departs`` and ``arrives`` are epoch minutes."""
    return (
        flight_routes(
            flights.withColumn("minutes", parse_duration(col("flight_time"))), schedules
        )
        .where(
            "minutes > 0 AND flight_date IS NOT NULL AND departure_minute IS NOT NULL"
        )
        .withColumn("departs", epoch_minute("flight_date", col("departure_minute")))
        .selectExpr(
            "flight_code",
            "flight_date",
            "aircraft_id",
            *ROUTE_KEY,
            "departs",
            "departs + minutes AS arrives"
        )
    )


def with_previous_flight(flights: DataFrame, partition_key: str) -> DataFrame:
    """Add the ``previous_flight`` per aircraft or person, its arrival time (``landed``) and airport (``landed_at``)."""
    return with_lag_columns(
        flights.select(partition_key, "flight_code", *ROUTE_KEY, "departs", "arrives"),
        [partition_key],
        ["departs", "flight_code"],
        previous_flight="flight_code",
        landed="arrives",
        landed_at="destination",
    )


def get_stored_routes(tables: Tables) -> DataFrame:
    """Return stored flights whose schedule has both an origin and a destination."""
    return filter_complete_routes(
        flight_routes(tables.flights, tables.flight_schedules)
    )


def get_stored_timed_flights(tables: Tables) -> DataFrame:
    return timed_flights(tables.flights, tables.flight_schedules)


def build_flight_lookup(flights: DataFrame) -> DataFrame:
    """Return the lowest ``flight_code``, its aircraft and the ``match_count`` per flight number and date."""
    return (
        flights.where("flight_number IS NOT NULL AND flight_date IS NOT NULL")
        .groupBy(*FLIGHT_LOOKUP_KEY)
        .agg(
            F.min("flight_code").alias("flight_code"),
            min_by("aircraft_id", "flight_code").alias("aircraft_id"),
            count("*").alias("match_count"),
        )
    )


def resolve_flights(searches: DataFrame, flights: DataFrame) -> DataFrame:
    """Look up each row's flight by number and date. Unmatched rows get nulls and a ``match_count`` of 0."""
    return lookup(searches, build_flight_lookup(flights), FLIGHT_LOOKUP_KEY).fillna(
        0, "match_count"
    )
