"""Detect and repair data quality issues from earlier booking calls: empty return legs and duplicate bookings."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, max_by, min_by

from tarmac.operators.constraints import any_null
from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.verdicts import filter_accepted
from tarmac.plans.bookings.round_trips import (
    NATURAL_KEY,
    PURCHASE_KEY,
    validate_round_trips,
)
from tarmac.sources.scratch import materialize, materialize_counted
from tarmac.sources.store import Store


def pair_flights(
    bookings: DataFrame, flights: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Return the purchases that consist of exactly two flights on the same route in opposite directions.

    Only a purchase's lowest booking number on each flight is used, and the lower of the two is the outbound.
    """
    flight_pairs = (
        bookings.where(~any_null(NATURAL_KEY))
        .groupBy(*NATURAL_KEY)
        .agg(F.min("booking_number").alias("booking_number"))
        .groupBy(*PURCHASE_KEY)
        .agg(
            count("*").alias("flights"),
            F.min("booking_number").alias("outbound_booking"),
            F.max("booking_number").alias("return_booking"),
            min_by("flight_code", "booking_number").alias("flight_code"),
            max_by("flight_code", "booking_number").alias("return_code"),
        )
        .where("flights = 2")
    )
    stay_days = datediff("return_date", "outbound_date").alias("stay_days")
    valid_trips = filter_accepted(
        validate_round_trips(flight_pairs, flights, schedules)
    )
    return valid_trips.select(
        "outbound_booking", "return_booking", stay_days, "flight_code", "return_code"
    )


def pair_bookings(
    bookings: DataFrame, flights: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Return the two booking numbers of each round trip and the number of days between their flights."""
    return pair_flights(bookings, flights, schedules).drop("flight_code", "return_code")


def count_returning(trips: DataFrame, passengers: DataFrame) -> DataFrame:
    """Add each trip's passenger row count per leg, and the number of documents that appear only on the outbound."""
    trips = materialize(trips)
    legs = trips.selectExpr(
        "outbound_booking",
        "explode(array(outbound_booking, return_booking)) AS booking_number",
    )
    counts = (
        lookup(passengers, legs, "booking_number", "inner")
        .groupBy("outbound_booking", "person_id")
        .agg(
            expr("count_if(booking_number = outbound_booking) AS rows_out"),
            expr("count_if(booking_number != outbound_booking) AS rows_back"),
        )
        .groupBy("outbound_booking")
        .agg(
            F.sum("rows_out").alias("outbound_rows"),
            F.sum("rows_back").alias("return_rows"),
            expr("count_if(person_id IS NOT NULL AND rows_back = 0) AS not_returning"),
        )
    )
    return trips.join(counts, "outbound_booking", "left").fillna(
        0, ["outbound_rows", "return_rows", "not_returning"]
    )


def find_missing_return_passengers(
    trips: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Return the distinct outbound passenger rows of trips with an empty return leg, rekeyed to the return booking."""
    nonempty_bookings = passengers.selectExpr(
        "booking_number AS return_booking"
    ).distinct()
    empty_returns = trips.join(
        nonempty_bookings, "return_booking", "left_anti"
    ).selectExpr("outbound_booking AS booking_number", "return_booking")
    outbound = lookup(passengers, empty_returns, "booking_number", "inner")
    return (
        outbound.withColumn("booking_number", col("return_booking"))
        .select(*passengers.columns)
        .distinct()
    )


def backfill_return_passengers(store: Store) -> DataFrame:
    """Append the missing return passengers to the store and return them. Rerunning is a no-op."""
    trips = pair_bookings(store.bookings, store.flights, store.flight_schedules)
    missing, missing_count = materialize_counted(
        find_missing_return_passengers(trips, store.passengers)
    )
    if missing_count:
        store.append_rows("passengers", missing, f"backfill-{uuid.uuid4().hex}")
    return missing


def find_duplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Return the bookings that share a natural key, with each group's lowest booking number as ``kept_booking``."""
    duplicate_groups = (
        bookings.where(~any_null(NATURAL_KEY))
        .groupBy(*NATURAL_KEY)
        .agg(F.min("booking_number").alias("kept_booking"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup(bookings, duplicate_groups, NATURAL_KEY, "inner").select(
        "booking_number", "kept_booking"
    )


def merge_duplicate_bookings(store: Store) -> DataFrame:
    """Merge each group of duplicate bookings into its lowest booking number, and report what was removed per group.

    Passengers are reassigned before any booking is deleted, so an interrupted run leaves no orphaned rows and is
    safe to retry.
    """
    bookings = store.bookings
    passengers = store.passengers
    duplicates, duplicate_count = materialize_counted(find_duplicate_bookings(bookings))
    removed = duplicates.where("booking_number != kept_booking")
    reassigned = passengers.join(duplicates, "booking_number").withColumn(
        "booking_number", col("kept_booking")
    )
    merged = materialize(
        reassigned.groupBy(*passengers.columns).agg(count("*").alias("rows_before"))
    )
    if duplicate_count:
        store.replace_rows(
            "passengers",
            union_by_name(
                [passengers.join(duplicates, "booking_number", "left_anti"), merged]
            ),
        )
        store.retire_keys("bookings", removed)
        store.replace_rows(
            "bookings", bookings.join(removed, "booking_number", "left_anti")
        )
    return (
        union_by_name(
            [
                removed,
                merged.selectExpr("booking_number AS kept_booking", "rows_before"),
            ]
        )
        .groupBy("kept_booking")
        .agg(
            count("booking_number").alias("removed_bookings"),
            expr("coalesce(sum(rows_before), 0) AS rows_before"),
            count("rows_before").alias("rows_after"),
        )
    )
