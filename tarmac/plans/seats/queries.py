"""Entry points for seat queries. A pair is two vacant seats with consecutive ids in the same row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tarmac.functions.manifests import seats_asked
from tarmac.operators.verdicts import filter_accepted
from tarmac.plans.bookings.round_trips import check_requests, expand_booking_legs
from tarmac.plans.flights.admission import get_latest_filings
from tarmac.plans.seats import (
    allocation,
    conflicts,
    mirroring,
    occupancy,
    search,
    vacancy,
)
from tarmac.plans.seats.seat_maps import build_stored_seat_map
from tarmac.sources.scratch import create_scratch_folder, temporary_scratch
from tarmac.sources.store import Store
from tarmac.sources.tables import Source, open_tables


def find_seat_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find two adjacent vacant seats for each search. Mode 1 or null excludes cross-aisle pairs."""
    tables = open_tables(spark, source)
    return search.find_seat_pairs(
        tables.seat_requests,
        tables.flights,
        tables.aircraft_seats,
        tables.bookings,
        tables.passengers,
    )


def seat_pairs_at_request_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vacant seat count and first allowed pair for each search as of its request time."""
    tables = open_tables(spark, source)
    return search.seat_pairs_at_request_time(
        tables.seat_requests,
        tables.flights,
        tables.aircraft_seats,
        tables.bookings,
        tables.passengers,
    )


def allocate_seat_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate pairs to searches first come, first served, so that no seat is assigned twice."""
    tables = open_tables(spark, source)
    return allocation.allocate_seat_pairs(
        tables.seat_requests,
        tables.flights,
        tables.aircraft_seats,
        tables.bookings,
        tables.passengers,
    )


def unmet_pair_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per flight number and week, the searches with no pair and those blocked only by the aisle restriction."""
    tables = open_tables(spark, source)
    return search.unmet_pair_demand(
        tables.seat_requests,
        tables.flights,
        tables.aircraft_seats,
        tables.bookings,
        tables.passengers,
    )


def occupied_seats(spark: SparkSession, source: Source) -> DataFrame:
    """List the seats that passengers hold on each flight."""
    tables = open_tables(spark, source)
    return occupancy.occupied_seats(
        tables.passengers, tables.bookings, tables.aircraft_seats
    )


def vacant_seats(spark: SparkSession, source: Source) -> DataFrame:
    """List every vacant seat of every flight, with its row and placement."""
    tables = open_tables(spark, source)
    available_seats = vacancy.vacant_seats(
        build_stored_seat_map(tables), tables.aircraft_seats
    )
    return available_seats.select(
        "flight_code", "seat_id", "seat_row", "seat_placement"
    )


def adjacent_seat_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """List all vacant pairs of every flight, flagging those that cross the aisle."""
    tables = open_tables(spark, source)
    return vacancy.adjacent_seat_pairs(
        build_stored_seat_map(tables), tables.aircraft_seats
    ).drop("is_disjoint")


def first_seat_pair_per_flight(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first vacant pair and the vacant pair count for each flight and aisle mode."""
    return vacancy.find_first_seat_pair(
        build_stored_seat_map(open_tables(spark, source))
    )


def disjoint_pair_search(spark: SparkSession, source: Source) -> DataFrame:
    """Report per flight whether scanning vacant seats in non-overlapping pairs misses the first pair or all pairs."""
    tables = open_tables(spark, source)
    pairs = vacancy.adjacent_seat_pairs(
        build_stored_seat_map(tables), tables.aircraft_seats
    )
    return vacancy.compare_disjoint_pair_search(tables.flights, pairs)


def vacant_seat_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """List each flight's contiguous blocks of vacant seats in both aisle modes, for seating larger parties."""
    tables = open_tables(spark, source)
    return vacancy.vacant_seat_blocks(
        build_stored_seat_map(tables), tables.aircraft_seats
    )


def seat_parties_together(spark: SparkSession, source: Source) -> DataFrame:
    """For each leg of each bookable round trip, find the first block of vacant seats that fits the whole party."""
    tables = open_tables(spark, source)
    checked_requests = check_requests(
        tables.booking_requests,
        tables.flights,
        tables.flight_schedules,
        tables.bookings,
    )
    return search.seat_parties_together(
        filter_accepted(checked_requests),
        build_stored_seat_map(tables),
        tables.aircraft_seats,
    )


def seat_pairs_after_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Show how many pairs each flight would have left if all valid pending round trips were booked."""
    tables = open_tables(spark, source)
    checked_requests = check_requests(
        tables.booking_requests,
        tables.flights,
        tables.flight_schedules,
        tables.bookings,
    )
    requested_seats = expand_booking_legs(
        filter_accepted(checked_requests).withColumn(
            "seat_id", explode(seats_asked("manifest"))
        )
    )
    return vacancy.compare_pair_counts(build_stored_seat_map(tables), requested_seats)


def double_booked_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Find seats assigned more than once on the same flight, each with its earliest booking."""
    tables = open_tables(spark, source)
    return conflicts.find_double_booked_seats(tables.passengers, tables.bookings)


def reseat_misplaced_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Offer a vacant seat to each passenger whose seat is missing, on another aircraft or already taken."""
    tables = open_tables(spark, source)
    return conflicts.reseat_misplaced_passengers(
        tables.passengers, tables.bookings, tables.flights, tables.aircraft_seats
    )


def mirror_return_seats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Move passengers returning on a different aircraft to the matching seats, falling back to other vacant seats."""
    return mirroring.mirror_return_seats(Store(spark, data_dir, store_dir))


def request_seat_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count, before booking, the requested seats that are not on the aircraft, already held or requested earlier."""
    tables = open_tables(spark, source)
    return conflicts.count_request_seat_conflicts(
        tables.booking_requests, tables.flights, build_stored_seat_map(tables)
    )


def book_seats_first_come(spark: SparkSession, source: Source) -> DataFrame:
    """Decide which round trips get their seats when no seat is sold twice and each request is all or nothing."""
    tables = open_tables(spark, source)
    return conflicts.book_seats_first_come(
        tables.booking_requests, tables.flights, tables.bookings, tables.passengers
    )


def flight_load_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Report capacity, bookings, passengers and load factor for every flight."""
    tables = open_tables(spark, source)
    return occupancy.compute_flight_load_factors(
        tables.flights, tables.aircraft_seats, tables.bookings, tables.passengers
    )


def aircraft_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the seat moves and capacity shortfall caused by aircraft changes, before refiled flights are merged."""
    tables = open_tables(spark, source)
    filings = get_latest_filings(
        tables.flight_inserts, tables.schedule_weekdays, tables.flights
    )
    return occupancy.compute_aircraft_change_impact(
        filings,
        tables.flights,
        tables.aircraft_seats,
        tables.bookings,
        tables.passengers,
    )


def party_seating(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each booking of two or more seats as seated together, across the aisle or split."""
    tables = open_tables(spark, source)
    return occupancy.classify_party_seating(
        tables.passengers, tables.bookings, tables.flights, tables.aircraft_seats
    )


def export_passenger_lists(
    spark: SparkSession,
    source: Source,
    lists_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Export passenger lists partitioned by flight date and return the full contents of ``lists_dir``.

    If ``day`` is given, only that partition is overwritten and all others are unchanged. An exported date that
    no longer has passengers loses its partition.
    """
    tables = open_tables(spark, source)
    lists_dir = lists_dir or create_scratch_folder(spark, "passenger-lists").path
    flights = (
        tables.flights
        if day is None
        else tables.flights.where(col("flight_date") == day)
    )
    with temporary_scratch(spark):
        lists_df = occupancy.passenger_lists(
            tables.passengers, tables.bookings, flights, tables.aircraft_seats
        )
        occupancy.write_passenger_lists(lists_df, lists_dir, day)
    return occupancy.read_passenger_lists(spark, lists_dir)
