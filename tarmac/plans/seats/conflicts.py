"""Detect and resolve double-booked, contested and wrong-aircraft seats. Booking validates none of these cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, struct

from tarmac.functions.manifests import seats_asked
from tarmac.operators.first_come import find_rejected_claimants
from tarmac.operators.joins import lookup
from tarmac.operators.numbering import number_within
from tarmac.plans.bookings.parties import get_booked_passengers
from tarmac.plans.bookings.round_trips import expand_booking_legs
from tarmac.plans.seats.seat_maps import (
    FLIGHT_SECTION_KEY,
    MASK_COLUMNS,
    build_empty_seat_map,
    build_held_masks,
    locate_seats,
    remove_held,
    aggregate_section_loads,
)
from tarmac.plans.seats.vacancy import vacant_seats
from tarmac.sources.scratch import materialize

FLIGHT_SEAT_KEY = ("flight_code", "seat_id")

_RESEATING_ORDER = ("booking_number", "seat_id", "person_id", "person_name", "price_id")


def find_double_booked_seats(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the seats held by multiple distinct passenger rows on one flight, each with its earliest booking.

    Bitmasks prefilter the input so that the distinct counts run only on the few candidate seats.
    """
    booked_passengers = get_booked_passengers(passengers, bookings)
    conflict_masks = materialize(
        aggregate_section_loads(booked_passengers)
        .where("crowded != 0")
        .select(*FLIGHT_SECTION_KEY, "crowded")
    )
    booking_priority = struct(
        isnull("time_of_booking"), "time_of_booking", "booking_number"
    )
    return (
        lookup(
            locate_seats(booked_passengers), conflict_masks, FLIGHT_SECTION_KEY, "inner"
        )
        .where("crowded & bit != 0")
        .select("flight_code", "time_of_booking", *passengers.columns)
        .distinct()
        .groupBy(*FLIGHT_SEAT_KEY)
        .agg(
            count("*").alias("holder_rows"),
            count_distinct("booking_number").alias("booking_count"),
            count_distinct("person_id").alias("person_count"),
            F.min(booking_priority)["booking_number"].alias("first_booking"),
        )
        .where("holder_rows > 1")
    )


def reseat_misplaced_passengers(
    passengers: DataFrame, bookings: DataFrame, flights: DataFrame, seats: DataFrame
) -> DataFrame:
    """Offer a vacant seat to each passenger whose seat is missing, on another aircraft or already taken.

    A flight's k-th such passenger gets its k-th lowest vacant seat, or null if none remain.
    """
    booked_passengers = get_booked_passengers(
        passengers, bookings.join(flights, "flight_code", "left_semi")
    )
    sections = build_empty_seat_map(flights.select("flight_code", "aircraft_id"), seats)
    sections = materialize(
        sections.join(
            aggregate_section_loads(booked_passengers), FLIGHT_SECTION_KEY, "full"
        ).fillna(0, MASK_COLUMNS)
    )
    ranked_passengers = number_within(
        _find_misplaced_passengers(booked_passengers, sections),
        ["flight_code"],
        _RESEATING_ORDER,
        "vacancy_rank",
    )
    available_seats = vacant_seats(remove_held(sections), seats)
    offers = available_seats.selectExpr(
        "flight_code", "vacancy_rank", "seat_id AS new_seat_id"
    )
    return ranked_passengers.join(offers, ["flight_code", "vacancy_rank"], "left").drop(
        "vacancy_rank"
    )


def _find_misplaced_passengers(
    booked_passengers: DataFrame, sections: DataFrame
) -> DataFrame:
    """Return distinct passenger rows with a seat ``problem``, excluding each shared seat's first row in sort order."""
    masks = sections.selectExpr(
        *FLIGHT_SECTION_KEY, "seats", "crowded | (held & ~seats) AS doubtful"
    )
    problem_sql = """CASE WHEN seat_id IS NULL THEN 'no_seat'
                      WHEN seats & bit = 0 THEN 'wrong_aircraft'
                      ELSE 'seat_taken' END"""
    candidates = materialize(
        lookup(
            locate_seats(booked_passengers),
            masks.where("doubtful != 0"),
            FLIGHT_SECTION_KEY,
        )
        .where("seat_id IS NULL OR doubtful & bit != 0")
        .selectExpr("flight_code", *_RESEATING_ORDER, f"{problem_sql} AS problem")
        .distinct()
    )
    passenger_key = struct(*_RESEATING_ORDER)
    first_holders = (
        candidates.where("problem = 'seat_taken'")
        .groupBy(*FLIGHT_SEAT_KEY)
        .agg(F.min(passenger_key).alias("keeper"))
    )
    return (
        lookup(candidates, first_holders, FLIGHT_SEAT_KEY)
        .where(~passenger_key.eqNullSafe(col("keeper")))
        .select(*candidates.columns)
    )


def count_request_seat_conflicts(
    requests: DataFrame, flights: DataFrame, seat_map: DataFrame
) -> DataFrame:
    """Count, per request and leg, the seats that are not on the aircraft, already held or requested earlier."""
    legs = expand_booking_legs(_with_requested_seats(requests)).join(
        flights, "flight_code", "left_semi"
    )
    requested_seats = materialize(
        legs.selectExpr(
            "request_id", "leg", "flight_code", "explode_outer(seat_ids) AS seat_id"
        )
    )
    first_requests = requested_seats.groupBy(*FLIGHT_SEAT_KEY).agg(
        F.min("request_id").alias("first_request")
    )
    seats_with_masks = lookup(
        locate_seats(requested_seats), seat_map, FLIGHT_SECTION_KEY
    ).fillna(0, ["seats", "vacant"])
    return (
        lookup(seats_with_masks, first_requests, FLIGHT_SEAT_KEY)
        .groupBy("request_id", "leg", "flight_code")
        .agg(
            count("seat_id").alias("seats_asked"),
            expr("count_if(seats & bit = 0) AS not_on_aircraft"),
            expr("count_if(seats & ~vacant & bit != 0) AS already_held"),
            expr(
                "count_if(vacant & bit != 0 AND first_request < request_id) AS asked_earlier"
            ),
        )
    )


def book_seats_first_come(
    requests: DataFrame, flights: DataFrame, bookings: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Allocate seats in request id order, granting each request all of its seats on both flights or none.

    ``lost_to`` is the lowest id among the granted requests that took one of a rejected request's seats.
    """
    for code_column in ("flight_code", "return_code"):
        requests = requests.join(
            flights.selectExpr(
                f"flight_code AS {code_column}", f"true AS {code_column}_known"
            ),
            code_column,
            "left",
        )
    requests = materialize(
        _with_requested_seats(requests).selectExpr(
            "request_id",
            "flight_code",
            "return_code",
            "seat_ids",
            "flight_code_known AND return_code_known AS known",
        )
    )
    claims = (
        requests.where("known")
        .selectExpr(
            "request_id",
            "seat_ids",
            "explode(array_distinct(array(flight_code, return_code))) AS flight_code",
        )
        .selectExpr("request_id", "flight_code", "explode(seat_ids) AS seat_id")
    )
    held_masks = build_held_masks(get_booked_passengers(passengers, bookings))
    held_seat_claims = lookup(
        locate_seats(claims), held_masks, FLIGHT_SECTION_KEY, "inner"
    ).where("held & bit != 0")
    blocked_requests = materialize(
        held_seat_claims.selectExpr("request_id", "true AS blocked").distinct()
    )

    eligible_claims = lookup(claims, blocked_requests, "request_id", "left_anti")
    rejected_requests = find_rejected_claimants(
        eligible_claims, "request_id", FLIGHT_SEAT_KEY
    )
    granted_claims = lookup(
        eligible_claims, rejected_requests, "request_id", "left_anti"
    ).withColumnRenamed("request_id", "buyer")
    conflict_winners = (
        lookup(
            lookup(eligible_claims, rejected_requests, "request_id", "left_semi"),
            granted_claims,
            FLIGHT_SEAT_KEY,
            "inner",
        )
        .groupBy("request_id")
        .agg(F.min("buyer").alias("lost_to"))
    )
    outcome_sql = """CASE WHEN known IS NULL THEN 'unknown_flight'
                      WHEN blocked THEN 'seat_held'
                      WHEN lost_to IS NOT NULL THEN 'seat_lost'
                      ELSE 'granted' END AS outcome"""
    flagged_requests = requests.join(blocked_requests, "request_id", "left").join(
        conflict_winners, "request_id", "left"
    )
    return flagged_requests.selectExpr("request_id", outcome_sql, "lost_to")


def _with_requested_seats(requests: DataFrame) -> DataFrame:
    return requests.withColumn("seat_ids", seats_asked("manifest"))
