"""Book round trips: each request either creates two bookings with the same passengers or is rejected entirely."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    forall,
    isnull,
    lit,
    posexplode,
)

from tarmac.functions.manifests import parse_record, is_well_formed, extract_records
from tarmac.operators.constraints import any_null, get_first_per_new_key
from tarmac.operators.joins import lookup, prefilter_by_batch, union_by_name
from tarmac.operators.numbering import get_max_key, number_rows
from tarmac.operators.verdicts import filter_accepted, reject
from tarmac.plans.bookings.manifests import explode_manifests
from tarmac.sources.loads import LoadJob
from tarmac.sources.scratch import materialize_counted
from tarmac.sources.store import Store

PAYER_KEY = ("card_issued_by", "cardholders_name")
PURCHASE_KEY = ("time_of_booking", *PAYER_KEY)

# Identifies a booking when the caller does not know its booking number.
NATURAL_KEY = ("flight_code", *PURCHASE_KEY)


def validate_round_trips(
    trips: DataFrame, flights: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Validate that the route of ``return_code`` is the reverse of the route of ``flight_code``.

    Adds the airports and date of both legs, and the rejection reason ``unknown_flight`` or ``route_mismatch``. A
    null airport never matches. The order of the dates is not checked.
    """
    flight_routes = flights.join(
        schedules.withColumn("scheduled", lit(True)), "flight_number", "left"
    )
    for leg, join_key in (("outbound", "flight_code"), ("return", "return_code")):
        leg_routes = flight_routes.selectExpr(
            f"flight_code AS {join_key}",
            f"originating_airport AS {leg}_origin",
            f"destination_airport AS {leg}_destination",
            f"flight_date AS {leg}_date",
            f"scheduled AS {leg}_scheduled",
        )
        trips = lookup(trips, leg_routes, join_key)
    flag_cols = ("outbound_scheduled", "return_scheduled")
    mismatch = expr(
        "(outbound_origin = return_destination AND return_origin = outbound_destination) IS NOT TRUE"
    )
    return reject(
        reject(trips, "unknown_flight", any_null(flag_cols)), "route_mismatch", mismatch
    ).drop(*flag_cols)


def expand_booking_legs(requests: DataFrame) -> DataFrame:
    """Explode each request into ``leg`` 0 (outbound) and ``leg`` 1 (return), each with its own ``flight_code``."""
    shared_cols = [
        column
        for column in requests.columns
        if column not in ("flight_code", "return_code")
    ]
    return requests.select(
        *shared_cols,
        posexplode(array("flight_code", "return_code")).alias("leg", "flight_code"),
    )


def resolve_booking_numbers(legs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Look up legs by natural key, adding ``match_count`` and, for a unique match, ``booking_number``."""
    candidates = prefilter_by_batch(bookings, legs, legs.count(), NATURAL_KEY)
    matches = candidates.groupBy(*NATURAL_KEY).agg(
        count("*").alias("match_count"),
        expr("IF(count(*) = 1, min(booking_number), NULL) AS booking_number"),
    )
    return lookup(legs, matches, NATURAL_KEY).fillna(0, "match_count")


def check_requests(
    requests: DataFrame, flights: DataFrame, schedules: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Validate each request and add its first rejection reason, if any.

    The route checks are followed by ``missing_field``, ``bad_manifest`` and ``duplicate_booking``. A request is a
    duplicate unless it is the first valid one to use the natural keys of both of its legs, which must differ.
    """
    validated, accepted_ids = _resolve_request_conflicts(
        requests, flights, schedules, bookings
    )
    return _reject_duplicate_requests(
        validated, accepted_ids.withColumn("trip", lit(0))
    ).drop("trip")


def book_round_trips(
    requests: DataFrame, flights: DataFrame, schedules: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Validate the requests and assign the accepted ones an ``outbound_booking`` and a ``return_booking`` number.

    Only the accepted request IDs are sorted and numbered; the manifests are joined back afterwards.
    """
    validated, accepted_ids = _resolve_request_conflicts(
        requests, flights, schedules, bookings
    )
    numbered = _reject_duplicate_requests(
        validated, number_rows(accepted_ids, ["request_id"], "trip")
    )
    return_booking = get_max_key("booking_number", bookings) + 2 * col("trip")
    return numbered.withColumns(
        {"outbound_booking": return_booking - 1, "return_booking": return_booking}
    ).drop("trip")


def _resolve_request_conflicts(
    requests: DataFrame, flights: DataFrame, schedules: DataFrame, bookings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with row-level rejection reasons, and the IDs of valid requests with no duplicate leg."""
    route_checked = validate_round_trips(requests, flights, schedules).select(
        *requests.columns, "reason"
    )
    null_checked = reject(route_checked, "missing_field", any_null(PURCHASE_KEY))
    validated, request_count = materialize_counted(
        reject(
            null_checked,
            "bad_manifest",
            ~forall(extract_records("manifest"), is_well_formed),
        )
    )
    legs = expand_booking_legs(filter_accepted(validated))
    existing_bookings = prefilter_by_batch(
        bookings, legs, 2 * request_count, NATURAL_KEY
    )
    leg_counts = (
        get_first_per_new_key(legs, existing_bookings, NATURAL_KEY, "request_id")
        .groupBy("request_id")
        .count()
    )
    return validated, leg_counts.where("count = 2").select("request_id")


def _reject_duplicate_requests(
    validated: DataFrame, accepted_trips: DataFrame
) -> DataFrame:
    verdicts = reject(
        validated.join(accepted_trips, "request_id", "left"),
        "duplicate_booking",
        isnull("trip"),
    )
    return verdicts.select(*validated.columns, "trip")


def new_bookings(booked: DataFrame) -> DataFrame:
    """Build the two booking rows for each accepted request."""
    return expand_booking_legs(booked).withColumn(
        "booking_number", expr("outbound_booking + leg")
    )


def attach_passengers(booked: DataFrame) -> DataFrame:
    """Build one passenger row per manifest record and leg of each accepted request, with the leg's booking number."""
    return new_bookings(
        explode_manifests(booked).withColumns(parse_record(col("record_text")))
    )


def book_into(
    requests: DataFrame, store: Store, job: str = "book_round_trips"
) -> DataFrame:
    """Validate the requests against the store and assign booking numbers.

    Keys of legs that earlier loads rejected as duplicates still count as used, so the result does not depend on
    how the inbox is split into loads.
    """
    used_keys = [store.with_retired("bookings")]
    if store.has_quarantine(job):
        rejected_duplicates = store.quarantine(job).where(
            "reason = 'duplicate_booking'"
        )
        used_keys.append(expand_booking_legs(rejected_duplicates).select(*NATURAL_KEY))
    return book_round_trips(
        requests, store.flights, store.flight_schedules, union_by_name(used_keys)
    )


BOOK_ROUND_TRIPS = LoadJob(
    "book_round_trips",
    "request_id",
    book_into,
    {"bookings": new_bookings, "passengers": attach_passengers},
)
