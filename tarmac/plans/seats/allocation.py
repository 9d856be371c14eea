"""Sequential seat pair allocation: each search reserves a pair, making it unavailable to later searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from tarmac.operators.joins import lookup
from tarmac.operators.numbering import number_within
from tarmac.plans.flights.routes import resolve_flights
from tarmac.plans.seats.search import filter_to_searched_flights
from tarmac.plans.seats.seat_maps import (
    build_seat_map,
    count_set_bits,
    lowest_seat_sql,
    seat_bit_sql,
)
from tarmac.plans.seats.vacancy import disallows_cross_aisle
from tarmac.sources.scratch import materialize

# The lowest seat in section ``part`` that starts a pair eligible for ``search``.
_FIRST_ALLOWED_SEAT_SQL = lowest_seat_sql(
    "part.section", "(part.pairs & IF(search.strict, part.strict_pairs, -1))"
)

# The pair bitmask of ``part`` after clearing the three pairs that contain ``seat`` or ``seat + 1``.
_REMAINING_PAIRS_SQL = f"part.pairs & ~({' | '.join(seat_bit_sql('part.section', f'try_add(seat, {offset})') for offset in (-1, 0, 1))})"

# Fold over a flight's search queue with its sections as state. The one-element array only binds the chosen ``seat``.
_ALLOCATE_PAIRS_SQL = f"""
    aggregate(
        queue,
        named_struct('cabin', sections, 'given', CAST(array() AS array<bigint>)),
        (state, search) -> transform(
            array(array_min(transform(state.cabin, part -> {_FIRST_ALLOWED_SEAT_SQL}))),
            seat -> named_struct(
                'cabin', transform(state.cabin, part -> named_struct(
                    'section', part.section, 'pairs', {_REMAINING_PAIRS_SQL}, 'strict_pairs', part.strict_pairs
                )),
                'given', array_append(state.given, seat)
            )
        )[0],
        state -> state.given
    )
"""


def allocate_seat_pairs(
    searches: DataFrame,
    flights: DataFrame,
    seats: DataFrame,
    bookings: DataFrame,
    passengers: DataFrame,
) -> DataFrame:
    """Process each flight's searches chronologically, allocating the lowest remaining eligible pair to each.

    Every successful search consumes a pair, and once one fails, so do all later ones with the same ``strict`` flag.
    Searches per flag value can therefore be capped at the flight's pair count, which bounds the queue by cabin size.
    """
    resolved = resolve_flights(searches, flights).select(
        "request_id",
        "flight_code",
        "requested_at",
        disallows_cross_aisle().alias("strict"),
    )
    ranked = number_within(
        resolved.where("flight_code IS NOT NULL"),
        ["flight_code", "strict"],
        ["requested_at", "request_id"],
        "place",
    )
    searched_flights, bookings = filter_to_searched_flights(searches, flights, bookings)
    available_pairs = materialize(
        build_seat_map(searched_flights, seats, bookings, passengers)
        .where("pairs != 0")
        .groupBy("flight_code")
        .agg(
            count_set_bits("pairs").alias("pair_count"),
            collect_list(struct("section", "pairs", "strict_pairs")).alias("sections"),
        )
    )
    allocations = (
        lookup(ranked, available_pairs, "flight_code", "inner")
        .where("place <= pair_count")
        .groupBy("flight_code")
        .agg(
            sort_array(
                collect_list(struct("requested_at", "request_id", "strict"))
            ).alias("queue")
        )
        .join(available_pairs, "flight_code")
        .selectExpr("queue.request_id", f"{_ALLOCATE_PAIRS_SQL} AS first_seat")
        .selectExpr("inline(arrays_zip(request_id, first_seat))")
    )
    return resolved.join(allocations, "request_id", "left").selectExpr(
        "request_id", "flight_code", "first_seat", "first_seat + 1 AS second_seat"
    )
