"""Entry points for travellers and payers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.numbering import number_rows
from tarmac.plans.flights.routes import (
    flight_routes,
    get_stored_routes,
    get_stored_timed_flights,
)
from tarmac.plans.forecasts.features import FIRST_FORECAST_DAY
from tarmac.plans.travellers import histories, homecoming, payers, recommendations
from tarmac.sources.tables import Source, open_tables


def number_passenger_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Assign dense, deterministic surrogate keys to passengers, ordered by person ID, booking, seat, name and fare."""
    passengers = open_tables(spark, source).passengers
    # The file row index only breaks ties between identical rows, so a large set of duplicates can span several tasks.
    indexed_passengers = passengers.selectExpr("*", "_metadata.row_index")
    sort_columns = [
        "person_id",
        "booking_number",
        "seat_id",
        "person_name",
        "price_id",
        "row_index",
    ]
    return number_rows(indexed_passengers, sort_columns, "passenger_key").select(
        "passenger_key", *passengers.columns
    )


def traveller_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each traveller's flight count, first and last date, longest gap and most frequent destination."""
    tables = open_tables(spark, source)
    traveller_flights = histories.flights_taken(tables.passengers, tables.bookings)
    return histories.summarize_traveller_histories(
        traveller_flights, tables.flights, tables.flight_schedules
    )


def traveller_flight_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Find person IDs booked on flights that overlap in time."""
    tables = open_tables(spark, source)
    traveller_flights = histories.flights_taken(tables.passengers, tables.bookings)
    return histories.traveller_flight_clashes(
        traveller_flights, get_stored_timed_flights(tables)
    )


def travel_circles(spark: SparkSession, source: Source) -> DataFrame:
    """Group travellers linked by shared bookings, directly or transitively, into circles such as households."""
    return histories.travel_circles(open_tables(spark, source).passengers)


def recommend_destinations(
    spark: SparkSession,
    source: Source,
    before: date = FIRST_FORECAST_DAY,
    suggestions: int = 3,
) -> DataFrame:
    """Recommend new destinations to each traveller (three by default), based on flights before a cutoff date."""
    tables = open_tables(spark, source)
    routes = flight_routes(tables.flights, tables.flight_schedules)
    return recommendations.recommend_destinations(
        tables.passengers, tables.bookings, routes, before, suggestions
    )


def payer_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find cardholders stored under several spellings, which exact matching treats as different payers."""
    return payers.find_payer_spelling_variants(open_tables(spark, source).bookings)


def top_payers_per_route(
    spark: SparkSession, source: Source, top: int = 3
) -> DataFrame:
    """Return the ``top`` payers on each route by number of passengers booked."""
    tables = open_tables(spark, source)
    return payers.find_top_payers_per_route(
        tables.bookings, tables.passengers, get_stored_routes(tables), top
    )


def segment_payers(spark: SparkSession, source: Source, segments: int = 5) -> DataFrame:
    """Cluster payers into segments (five by default) by booking frequency, lead time and party size."""
    tables = open_tables(spark, source)
    return payers.segment_payers(
        tables.bookings, tables.passengers, tables.flights, segments
    )


def bring_travellers_home(
    spark: SparkSession, source: Source, home: str = homecoming.HOME_AIRPORT
) -> DataFrame:
    """Compute how many one-way travellers from the hub can return on vacant seats, and flag bottleneck flights."""
    flights = homecoming.flights_with_travellers_away(open_tables(spark, source), home)
    return homecoming.bring_travellers_home(flights, home)
