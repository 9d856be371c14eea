"""Joins and aggregations over bookings and their passengers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tarmac.operators.joins import union_by_name
from tarmac.sources.tables import Tables


def get_booked_passengers(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Join passengers to their bookings, excluding bookings with a null ``flight_code``."""
    return passengers.join(bookings.where("flight_code IS NOT NULL"), "booking_number")


def get_flight_passengers(
    flights: DataFrame, passengers: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return the passengers on ``flights`` with their booking and flight columns. The largest table is joined last."""
    return passengers.join(bookings.join(flights, "flight_code"), "booking_number")


def with_party_size(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Add each booking's passenger row count as ``passenger_rows``, defaulting to 0."""
    party_sizes = passengers.groupBy("booking_number").agg(
        count("*").alias("passenger_rows")
    )
    return bookings.join(party_sizes, "booking_number", "left").fillna(
        0, "passenger_rows"
    )


def count_travellers_per_flight(
    bookings: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Return ``passenger_count`` for each flight with passengers, after deduplicating passenger rows."""
    party_sizes = passengers.distinct().groupBy("booking_number").count()
    return (
        get_booked_passengers(party_sizes, bookings)
        .groupBy("flight_code")
        .agg(F.sum("count").alias("passenger_count"))
    )


def compute_growth_by_flight(before: Tables, after: Tables) -> DataFrame:
    """Return each flight's booking and passenger row counts in ``after``, and their change since ``before``."""
    count_columns = (
        "booking_count",
        "passenger_rows",
        "new_bookings",
        "new_passenger_rows",
    )
    sum_exprs = [
        expr(f"coalesce(sum({column}), 0) AS {column}") for column in count_columns
    ]
    deltas = union_by_name(
        [
            after.bookings.selectExpr(
                "booking_number",
                "flight_code",
                "1 AS booking_count",
                "1 AS new_bookings",
            ),
            after.passengers.selectExpr(
                "booking_number", "1 AS passenger_rows", "1 AS new_passenger_rows"
            ),
            before.bookings.selectExpr("booking_number", "-1 AS new_bookings"),
            before.passengers.selectExpr("booking_number", "-1 AS new_passenger_rows"),
        ]
    )
    per_booking = deltas.groupBy("booking_number").agg(
        F.max("flight_code").alias("flight_code"), *sum_exprs
    )
    return (
        per_booking.where("flight_code IS NOT NULL")
        .groupBy("flight_code")
        .agg(*sum_exprs)
    )
