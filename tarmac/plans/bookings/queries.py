"""Entry points for bookings. Queries that write accept a ``store_dir``, which defaults to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size, when

from tarmac.functions.manifests import RECORD_FIELDS, extract_records
from tarmac.operators.verdicts import filter_accepted, is_accepted, filter_rejected
from tarmac.plans.bookings import (
    documents,
    manifests,
    parties,
    rebooking,
    repairs,
    round_trips,
    salvage,
)
from tarmac.plans.bookings.round_trips import BOOK_ROUND_TRIPS
from tarmac.sources.store import Store
from tarmac.sources.tables import Source, Tables, open_tables


def book_round_trips(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
    strict: bool = False,
) -> DataFrame:
    """Create two bookings per request, each with all passengers, or quarantine the request with a rejection reason."""
    store = Store(spark, data_dir, store_dir)
    passenger_row_count = when(
        is_accepted(), 2 * size(extract_records("manifest")).cast("bigint")
    ).otherwise(0)
    return BOOK_ROUND_TRIPS.run(store, store.booking_requests, load, strict).select(
        "request_id",
        "reason",
        "outbound_booking",
        "return_booking",
        passenger_row_count.alias("passenger_rows"),
    )


def book_round_trips_resume(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Simulate recovery from a booking run that is interrupted between its two table writes.

    The run stops after writing the bookings, resumes from its persisted state, and then the whole inbox is
    resubmitted. Returns the final and added row counts per flight.
    """
    interrupted_store = Store(spark, data_dir, store_dir)
    verdicts = BOOK_ROUND_TRIPS.begin(
        interrupted_store, interrupted_store.booking_requests, "interrupted"
    )
    BOOK_ROUND_TRIPS.write(interrupted_store, verdicts, "interrupted", "bookings")

    restarted_store = Store(spark, data_dir, interrupted_store.root.path)
    BOOK_ROUND_TRIPS.resume(restarted_store)
    BOOK_ROUND_TRIPS.run(
        restarted_store, restarted_store.booking_requests, "resubmitted"
    )
    return parties.compute_growth_by_flight(Tables(spark, data_dir), restarted_store)


def validate_round_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Validate, without booking, that each return reverses its outbound route, and report airports and date order."""
    tables = open_tables(spark, source)
    validated = round_trips.validate_round_trips(
        tables.booking_requests, tables.flights, tables.flight_schedules
    )
    return validated.selectExpr(
        "request_id",
        "outbound_origin",
        "outbound_destination",
        "return_origin",
        "return_destination",
        "reason",
        "return_date < outbound_date AS return_before_outbound",
    )


def resolve_booking_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each request into its two legs and look up their stored booking numbers by flight, time and payer."""
    tables = open_tables(spark, source)
    legs = round_trips.expand_booking_legs(tables.booking_requests)
    resolved = round_trips.resolve_booking_numbers(legs, tables.bookings)
    return resolved.select(
        "request_id", "leg", "flight_code", "match_count", "booking_number"
    )


def parse_manifests(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each request's passenger manifest into typed rows and flag the malformed records."""
    records = manifests.type_passenger_records(
        manifests.explode_manifests(open_tables(spark, source).booking_requests)
    )
    return records.select(
        "request_id", "record_index", "record_text", *RECORD_FIELDS, "reason"
    )


def round_trip_passenger_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the passenger rows that booking the inbox would add on both legs, with their booking numbers."""
    tables = open_tables(spark, source)
    booked = round_trips.book_round_trips(
        tables.booking_requests,
        tables.flights,
        tables.flight_schedules,
        tables.bookings,
    )
    passenger_rows = round_trips.attach_passengers(filter_accepted(booked))
    return passenger_rows.select(
        "request_id", "leg", "record_index", "booking_number", *RECORD_FIELDS
    )


def pack_manifests(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each stored booking's passengers into a manifest, so that the booking can be replayed elsewhere."""
    tables = open_tables(spark, source)
    return manifests.pack_manifests(tables.bookings, tables.passengers)


def stored_round_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Pair the stored bookings into round trips and check that every outbound passenger is on the return leg."""
    tables = open_tables(spark, source)
    trips = repairs.pair_bookings(
        tables.bookings, tables.flights, tables.flight_schedules
    )
    return repairs.count_returning(trips, tables.passengers)


def backfill_return_passengers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill empty return bookings with the passengers of their outbound booking, and return the added rows."""
    return repairs.backfill_return_passengers(Store(spark, data_dir, store_dir))


def merge_duplicate_bookings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge duplicate bookings created by retries, so that the natural key (flight, time, payer) is unique again."""
    return repairs.merge_duplicate_bookings(Store(spark, data_dir, store_dir))


def rebook_withdrawn_flights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Withdraw flights outside their scheduled weekdays, and rebook each party on the next flight with capacity."""
    plan = rebooking.rebook_withdrawn_flights(Store(spark, data_dir, store_dir))
    return plan.withColumn(
        "new_seats", array_join(col("new_seats").cast("array<string>"), ",")
    )


def repair_manifests(spark: SparkSession, source: Source) -> DataFrame:
    """Recover name, document, seat and fare from malformed manifest records with a model fit on stored passengers."""
    tables = open_tables(spark, source)
    records = manifests.type_passenger_records(
        manifests.explode_manifests(tables.booking_requests)
    )
    malformed = filter_rejected(records).select(
        "request_id", "record_index", "record_text"
    )
    return salvage.repair_records(
        malformed, salvage.learn_record_fields(tables.passengers)
    )


def check_travel_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each passenger's document, before booking, as new, known, or known only under other names."""
    tables = open_tables(spark, source)
    return documents.check_travel_documents(tables.booking_requests, tables.passengers)
