"""Per-flight features as of two weeks before departure, with final outcomes as labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tarmac.operators.joins import lookup, union_by_name
from tarmac.plans.bookings.parties import get_booked_passengers
from tarmac.plans.seats.seat_maps import (
    count_set_bits,
    build_empty_seat_map,
    locate_held_seats,
    remove_held,
)

HORIZON_DAYS = 14

# Flights before this date are used for training; the rest are scored.
FIRST_FORECAST_DAY = date(2024, 3, 18)

# Each flight number's historical load factors are smoothed towards these priors, weighted by _PRIOR_SEATS.
_PRIOR_SEATS = 50
_PRIOR_FINAL_LOAD = 0.5
_PRIOR_LATE_LOAD = 0.1


def build_flight_features(
    flights: DataFrame,
    seats: DataFrame,
    bookings: DataFrame,
    passengers: DataFrame,
    first_forecast_day: date,
) -> DataFrame:
    """Build one feature row per flight with a non-null date. ``is_past`` marks the training rows.

    ``final_rows`` and ``sold_out`` are labels. All other columns derive from the flight's early bookings, made
    more than ``HORIZON_DAYS`` ahead, or from other historical flights.
    """
    flights = flights.where("flight_date IS NOT NULL")
    is_early = f"(time_of_booking < CAST(date_sub(flight_date, {HORIZON_DAYS}) AS TIMESTAMP_NTZ)) IS TRUE AS is_early"
    flagged_bookings = bookings.join(flights, "flight_code").selectExpr(
        "booking_number", "flight_code", is_early
    )
    occupancy = (
        locate_held_seats(get_booked_passengers(passengers, flagged_bookings))
        .groupBy("flight_code", "section")
        .agg(
            expr("count_if(NOT is_echo) AS final_rows"),
            expr("count_if(NOT is_echo AND is_early) AS early_rows"),
            expr("bit_or(IF(is_early, bit, 0)) AS held"),
            expr("bit_or(bit) AS finally_held"),
        )
    )
    early_seat_map = remove_held(
        build_empty_seat_map(flights, seats).join(
            occupancy, ["flight_code", "section"], "full"
        )
    )
    final_seat_map = remove_held(
        early_seat_map.selectExpr(
            "*",
            "vacant AS early_vacant",
            "strict_pairs AS early_pairs",
            "finally_held AS held",
        )
    )
    totals = (
        union_by_name([final_seat_map, flagged_bookings.where("is_early")])
        .groupBy("flight_code")
        .agg(
            F.sum("final_rows").alias("final_rows"),
            F.sum("early_rows").alias("early_rows"),
            count("booking_number").alias("early_bookings"),
            count_set_bits("seats").alias("capacity"),
            count_set_bits("early_vacant").alias("early_vacant"),
            count_set_bits("early_pairs").alias("early_pairs"),
            (count_set_bits("strict_pairs") == 0).alias("sold_out"),
        )
        .fillna(0)
    )
    splits = flights.select(
        "flight_code",
        "flight_number",
        (col("flight_date") < first_forecast_day).alias("is_past"),
    )
    return splits.join(totals, "flight_code")


def with_historical_loads(features: DataFrame) -> DataFrame:
    """Add smoothed final and late-booking historical load factors (passenger rows per seat) by flight number.

    Each past flight is excluded from its own history (leave-one-out) to prevent target leakage.
    """
    contributions = features.selectExpr(
        "*",
        "IF(is_past, capacity, 0) AS own_seats",
        "IF(is_past AND capacity > 0, final_rows, 0) AS own_final",
        "IF(is_past AND capacity > 0, final_rows - early_rows, 0) AS own_late",
    )
    history = contributions.groupBy("flight_number").agg(
        F.sum("own_seats").alias("all_seats"),
        F.sum("own_final").alias("all_final"),
        F.sum("own_late").alias("all_late"),
    )
    seats = col("all_seats") - col("own_seats") + _PRIOR_SEATS
    return (
        lookup(contributions, history, "flight_number")
        .select(
            *features.columns,
            (
                (expr("all_final - own_final") + _PRIOR_SEATS * _PRIOR_FINAL_LOAD)
                / seats
            ).alias("usual_final_load"),
            (
                (expr("all_late - own_late") + _PRIOR_SEATS * _PRIOR_LATE_LOAD) / seats
            ).alias("usual_late_load"),
        )
        .fillna(
            {"usual_final_load": _PRIOR_FINAL_LOAD, "usual_late_load": _PRIOR_LATE_LOAD}
        )
    )
