"""Search for two adjacent vacant seats by flight number and date.

Results are computed only for the searched flights, once per flight regardless of the number of searches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_if, expr, size, struct

from tarmac.functions.manifests import extract_records
from tarmac.functions.times import week_start
from tarmac.operators.joins import lookup
from tarmac.plans.bookings.parties import get_booked_passengers
from tarmac.plans.bookings.round_trips import expand_booking_legs
from tarmac.plans.flights.routes import FLIGHT_LOOKUP_KEY, build_flight_lookup
from tarmac.plans.seats.seat_maps import (
    build_seat_map,
    count_set_bits,
    build_empty_seat_map,
    min_seat_id,
    locate_held_seats,
    remove_held,
)
from tarmac.plans.seats.vacancy import (
    apply_aisle_mode,
    find_first_seat_pair,
    disallows_cross_aisle,
    vacant_seat_blocks,
)
from tarmac.sources.scratch import materialize

RESULT_COLUMNS = (
    "flight_code",
    "first_seat",
    "first_seat_placement",
    "second_seat",
    "second_seat_placement",
)


def filter_to_searched_flights(
    searches: DataFrame, flights: DataFrame, bookings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a lookup table of the searched flights, and the bookings on those flights."""
    searched_flights = flights.join(
        searches.select(*FLIGHT_LOOKUP_KEY).distinct(),
        list(FLIGHT_LOOKUP_KEY),
        "left_semi",
    )
    return build_flight_lookup(searched_flights), bookings.join(
        searched_flights, "flight_code", "left_semi"
    )


def precompute_search_results(
    flight_lookup: DataFrame,
    seats: DataFrame,
    bookings: DataFrame,
    passengers: DataFrame,
) -> DataFrame:
    """Precompute the result for each flight number and date in ``flight_lookup``, in both aisle modes (``strict``)."""
    return precompute_results_from_map(
        build_seat_map(flight_lookup, seats, bookings, passengers), seats
    )


def precompute_results_from_map(seat_map: DataFrame, seats: DataFrame) -> DataFrame:
    """Like ``precompute_search_results``, but use a seat map already built from the flight lookup."""
    results = find_first_seat_pair(seat_map, *FLIGHT_LOOKUP_KEY)
    for seat_column in ("first_seat", "second_seat"):
        results = lookup(
            results,
            seats.selectExpr(
                f"seat_id AS {seat_column}",
                f"seat_placement AS {seat_column}_placement",
            ),
            seat_column,
        )
    return results.selectExpr(
        *FLIGHT_LOOKUP_KEY, "query_mode = 1 AS strict", *RESULT_COLUMNS
    )


def join_search_results(
    searches: DataFrame, results: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Join batch or streaming searches to their precomputed results. No seats are reserved."""
    keyed_searches = searches.withColumn("strict", disallows_cross_aisle())
    return lookup(keyed_searches, results, [*FLIGHT_LOOKUP_KEY, "strict"]).select(
        "request_id", *passthrough_columns, *RESULT_COLUMNS
    )


def find_seat_pairs(
    searches: DataFrame,
    flights: DataFrame,
    seats: DataFrame,
    bookings: DataFrame,
    passengers: DataFrame,
) -> DataFrame:
    """Return the allowed pair with the lowest seat id for each search, or nulls if no flight or pair matches."""
    flight_lookup, bookings = filter_to_searched_flights(searches, flights, bookings)
    return join_search_results(
        searches, precompute_search_results(flight_lookup, seats, bookings, passengers)
    )


def unmet_pair_demand(
    searches: DataFrame,
    flights: DataFrame,
    seats: DataFrame,
    bookings: DataFrame,
    passengers: DataFrame,
) -> DataFrame:
    """Count searches per flight number and week: total, unmet, and unmet only because of the aisle restriction."""
    demand = searches.groupBy(*FLIGHT_LOOKUP_KEY).agg(
        count("*").alias("searches"),
        count_if(disallows_cross_aisle()).alias("strict_searches"),
    )
    flight_lookup, bookings = filter_to_searched_flights(searches, flights, bookings)
    availability = (
        build_seat_map(flight_lookup, seats, bookings, passengers)
        .groupBy(*FLIGHT_LOOKUP_KEY)
        .agg(
            expr("bool_or(pairs != 0) AS has_pair"),
            expr("bool_or(strict_pairs != 0) AS has_strict_pair"),
        )
    )
    return (
        demand.join(availability, list(FLIGHT_LOOKUP_KEY))
        .withColumn(
            "aisle_only",
            expr("IF(has_pair AND NOT has_strict_pair, strict_searches, 0)"),
        )
        .groupBy("flight_number", week_start("flight_date").alias("week_start"))
        .agg(
            F.sum("searches").alias("search_count"),
            expr("sum(IF(has_pair, aisle_only, searches)) AS unmet_count"),
            F.sum("aisle_only").alias("aisle_only_count"),
        )
    )


def seat_pairs_at_request_time(
    searches: DataFrame,
    flights: DataFrame,
    seats: DataFrame,
    bookings: DataFrame,
    passengers: DataFrame,
) -> DataFrame:
    """Evaluate each search against the bookings as of ``requested_at``. Bookings with no timestamp always count."""
    flight_lookup, bookings = filter_to_searched_flights(searches, flights, bookings)
    first_booking_times = (
        get_booked_passengers(passengers, bookings)
        .where("seat_id IS NOT NULL")
        .groupBy("flight_code", "seat_id")
        .agg(
            expr(
                "IF(count(time_of_booking) = count(*), min(time_of_booking), NULL) AS taken_at"
            )
        )
    )
    # A section's held mask has 33 bits, so each collected list is bounded at 33 entries.
    booking_events = (
        locate_held_seats(first_booking_times)
        .groupBy("flight_code", "section")
        .agg(collect_list(struct("taken_at", "bit")).alias("takings"))
    )
    seat_history = build_empty_seat_map(flight_lookup, seats).join(
        booking_events, ["flight_code", "section"], "left"
    )
    held_mask_at_request = expr(
        "aggregate(takings, 0L, (mask, seat) -> mask | IF(seat.taken_at > requested_at, 0, seat.bit))"
    )
    snapshots = apply_aisle_mode(
        remove_held(
            lookup(searches, seat_history, FLIGHT_LOOKUP_KEY).withColumn(
                "held", held_mask_at_request
            )
        )
    )
    return (
        snapshots.groupBy("request_id", "flight_code")
        .agg(
            count_set_bits("vacant").alias("vacant_count"),
            min_seat_id("allowed").alias("first_seat"),
        )
        .fillna(0, "vacant_count")
    )


def seat_parties_together(
    requests: DataFrame, seat_map: DataFrame, seats: DataFrame
) -> DataFrame:
    """Find, for each request and leg, the first contiguous block of vacant seats that fits the whole party.

    For ``seating``, a ``together`` block is preferred to an earlier ``across_aisle`` one. A single traveller gets the
    lowest vacant seat. If no block fits, ``seating`` is ``split`` when enough seats are vacant, else ``no_room``.
    An empty manifest yields ``no_party``. As with searches, no seats are reserved.
    """
    seat_map = materialize(seat_map)
    first_blocks = (
        vacant_seat_blocks(seat_map, seats)
        .selectExpr("*", "explode(sequence(2, int(seat_count))) AS party_size")
        .groupBy("flight_code", "party_size")
        .agg(
            expr("min(IF(query_mode = 1, first_seat, NULL)) AS together"),
            F.min("first_seat").alias("anyhow"),
        )
    )
    availability = seat_map.groupBy("flight_code").agg(
        count_set_bits("vacant").alias("room"), min_seat_id("vacant").alias("lowest")
    )
    legs = expand_booking_legs(
        requests.withColumn("party_size", size(extract_records("manifest")))
    )
    offers = lookup(
        lookup(legs, availability, "flight_code"),
        first_blocks,
        ["flight_code", "party_size"],
    )
    seating_sql = """CASE WHEN party_size = 0 THEN 'no_party'
                      WHEN together IS NOT NULL THEN 'together'
                      WHEN anyhow IS NOT NULL THEN 'across_aisle'
                      WHEN party_size <= room THEN 'split'
                      ELSE 'no_room' END AS seating"""
    return offers.withColumn(
        "together", expr("IF(party_size = 1, lowest, together)")
    ).selectExpr(
        "request_id",
        "leg",
        "flight_code",
        "party_size",
        seating_sql,
        "coalesce(together, anyhow) AS first_seat",
        "coalesce(together, anyhow) + (party_size - 1) AS last_seat",
    )
