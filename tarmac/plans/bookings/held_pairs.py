"""Book round trips with a confirmed seat hold, assigning the held pair to the first two travellers.

No other seats are assigned, because they might be on hold for someone else. Additional travellers, and everyone on the
return flight, are stored without a seat so that ``reseat_misplaced_passengers`` can offer them one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, explode, get, size, when

from tarmac.functions.manifests import RECORD_SEPARATOR, extract_records
from tarmac.operators.joins import lookup, prefilter_by_batch, union_by_name
from tarmac.operators.verdicts import (
    filter_accepted,
    is_accepted,
    reject,
    filter_rejected,
)
from tarmac.plans.bookings.round_trips import attach_passengers, book_into, new_bookings
from tarmac.sources.loads import LoadJob
from tarmac.sources.scratch import materialize, materialize_counted
from tarmac.sources.store import Store

_SEAT_KEY = ["flight_code", "seat_id"]


def get_confirming_requests(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the booking requests that confirmed a hold, with the hold's ``search_id`` and two seats."""
    holds = outcomes.where("outcome = 'confirmed'")
    seat_pairs = holds.selectExpr(
        "confirmed_by AS request_id",
        "request_id AS search_id",
        "first_seat",
        "second_seat",
    )
    return requests.join(seat_pairs, "request_id")


def seats_used() -> Column:
    """Return the held seats that a request's party occupies. A single traveller takes the first seat."""
    return F.slice(
        array("first_seat", "second_seat"), 1, size(extract_records("manifest"))
    )


def check_still_vacant(
    requests: DataFrame, bookings: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Reject a request as ``seat_taken`` if a seat it needs was sold by a job that ignores holds.

    Both stored tables are prefiltered during the scan, so only rows for held flights and seats are shuffled.
    """
    claims = requests.select(
        "request_id", "flight_code", explode(seats_used()).alias("seat_id")
    )
    claims, claim_count = materialize_counted(claims)
    flight_bookings = prefilter_by_batch(
        bookings, claims, claim_count, ["flight_code"]
    ).select("booking_number", "flight_code")
    flight_bookings, booking_count = materialize_counted(flight_bookings)
    occupants = prefilter_by_batch(passengers, claims, claim_count, ["seat_id"])
    occupants = prefilter_by_batch(
        occupants, flight_bookings, booking_count, ["booking_number"]
    )
    sold_seats = prefilter_by_batch(
        lookup(occupants, flight_bookings, "booking_number", "inner"),
        claims,
        claim_count,
        _SEAT_KEY,
    )
    conflicts = (
        claims.join(sold_seats.select(*_SEAT_KEY).distinct(), _SEAT_KEY)
        .selectExpr("request_id", "true AS sold")
        .distinct()
    )
    return reject(
        requests.join(conflicts, "request_id", "left"), "seat_taken", col("sold")
    ).drop("sold")


def seat_in_held_pair(booked: DataFrame) -> DataFrame:
    """Build passenger rows for both legs, assigning seats only to the first two travellers on the outbound leg."""
    without_blanks = booked.withColumn(
        "manifest", array_join(extract_records("manifest"), RECORD_SEPARATOR)
    )
    seat = when(
        col("leg") == 0, get(array("first_seat", "second_seat"), "record_index")
    )
    return attach_passengers(without_blanks).withColumn("seat_id", seat)


def _process_requests(requests: DataFrame, store: Store) -> DataFrame:
    validated = materialize(
        check_still_vacant(requests, store.bookings, store.passengers)
    )
    return union_by_name(
        [
            book_into(
                filter_accepted(validated).drop("reason"), store, BOOK_HELD_PAIRS.name
            ),
            filter_rejected(validated),
        ]
    )


BOOK_HELD_PAIRS = LoadJob(
    "book_held_pairs",
    "request_id",
    _process_requests,
    {"bookings": new_bookings, "passengers": seat_in_held_pair},
)


def book_held_pairs(
    store: Store, outcomes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Book confirmed, unprocessed holds from the full ``outcomes`` history, and return results for all confirmed holds.

    The ``seat_taken`` check is followed by standard round-trip validation. Outcomes are append-only, so the count of
    confirming requests identifies the load: a rerun or retry reuses the same load, and new confirmations start another.
    """
    confirmed_requests, request_count = materialize_counted(
        get_confirming_requests(outcomes, requests)
    )
    BOOK_HELD_PAIRS.run(store, confirmed_requests, f"first-{request_count}")
    return store.journal(BOOK_HELD_PAIRS.name).select(
        *("request_id", "search_id", "flight_code", "first_seat", "second_seat"),
        *("reason", "outbound_booking", "return_booking"),
        when(is_accepted(), size(seats_used()))
        .otherwise(0)
        .cast("bigint")
        .alias("seats_sold"),
        when(is_accepted(), 2 * size(extract_records("manifest")))
        .otherwise(0)
        .cast("bigint")
        .alias("passenger_rows"),
    )
