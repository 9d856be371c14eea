"""Seat occupancy reports: held seats, load factors, party seating and passenger lists."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bit_or, col, count, expr

from tarmac.operators.joins import lookup
from tarmac.operators.numbering import number_within
from tarmac.plans.bookings.parties import get_booked_passengers, get_flight_passengers
from tarmac.plans.seats.seat_maps import (
    build_seat_map,
    build_cabin_sections,
    count_set_bits,
    build_held_masks,
    locate_seats,
    aggregate_section_loads,
)
from tarmac.sources.folders import Folder

PASSENGER_LIST_SCHEMA = {
    "flight_code": "bigint",
    "list_number": "bigint",
    "flight_date": "date",
    "booking_number": "bigint",
    "person_name": "string",
    "person_id": "string",
    "seat_id": "bigint",
    "price_id": "bigint",
    "seat_row": "int",
    "seat_placement": "string",
}


def occupied_seats(
    passengers: DataFrame, bookings: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return the flight code and seat id of each held seat that exists in ``seats``, regardless of aircraft."""
    sections = aggregate_section_loads(get_booked_passengers(passengers, bookings))
    return (
        sections.join(locate_seats(seats), "section")
        .where("held & bit != 0")
        .select("flight_code", "seat_id")
    )


def compute_flight_load_factors(
    flights: DataFrame, seats: DataFrame, bookings: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Compute each flight's capacity, booking and passenger row counts, and the share of its aircraft's seats held."""
    flight_aircraft = flights.select("flight_code", "aircraft_id")
    cabin_masks = (
        locate_seats(seats)
        .groupBy("aircraft_id", "section")
        .agg(bit_or("bit").alias("seats"))
    )
    sections = aggregate_section_loads(get_booked_passengers(passengers, bookings))
    flight_loads = (
        lookup(
            sections.join(flight_aircraft, "flight_code"),
            cabin_masks,
            ["aircraft_id", "section"],
        )
        .groupBy("flight_code")
        .agg(
            F.sum("passenger_rows").alias("passenger_rows"),
            count_set_bits("held & seats").alias("seats_held"),
        )
    )
    capacities = cabin_masks.groupBy("aircraft_id").agg(
        count_set_bits("seats").alias("capacity")
    )
    count_columns = ["capacity", "booking_count", "passenger_rows", "seats_held"]
    return (
        lookup(flight_aircraft, capacities, "aircraft_id")
        .join(
            bookings.groupBy("flight_code").agg(count("*").alias("booking_count")),
            "flight_code",
            "left",
        )
        .join(flight_loads, "flight_code", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "flight_code",
            *count_columns,
            "try_divide(seats_held, capacity) AS load_factor",
        )
    )


def compute_aircraft_change_impact(
    filings: DataFrame,
    flights: DataFrame,
    seats: DataFrame,
    bookings: DataFrame,
    passengers: DataFrame,
) -> DataFrame:
    """Compute the held seats to move and the capacity shortfall for stored flights refiled with another aircraft."""
    new_aircraft = filings.selectExpr("flight_code", "aircraft_id AS new_aircraft")
    changed_flights = flights.join(new_aircraft, "flight_code").where(
        "NOT aircraft_id <=> new_aircraft"
    )
    capacities = seats.groupBy(col("aircraft_id").alias("new_aircraft")).agg(
        count("*").alias("new_capacity")
    )
    flight_loads = (
        build_seat_map(
            changed_flights,
            seats,
            lookup(bookings, changed_flights, "flight_code", "left_semi"),
            passengers,
        )
        .groupBy(
            "flight_code", col("aircraft_id").alias("old_aircraft"), "new_aircraft"
        )
        .agg(
            count_set_bits("seats").alias("old_capacity"),
            count_set_bits("seats & ~vacant").alias("seats_to_move"),
        )
    )
    loads_with_capacity = lookup(flight_loads, capacities, "new_aircraft").fillna(
        0, "new_capacity"
    )
    return loads_with_capacity.selectExpr(
        *flight_loads.columns,
        "new_capacity",
        "greatest(seats_to_move - new_capacity, 0) AS shortfall",
    )


def classify_party_seating(
    passengers: DataFrame, bookings: DataFrame, flights: DataFrame, seats: DataFrame
) -> DataFrame:
    """Classify each booking with two or more seats on its flight's aircraft as together, across the aisle or split.

    Each adjacent pair merges two contiguous blocks, so the block count is the seat count minus the pair count.
    """
    party_masks = (
        build_held_masks(passengers, ["booking_number"])
        .join(bookings, "booking_number")
        .join(flights, "flight_code")
    )
    seat_count = count_set_bits("held & seats")
    seating_sql = "CASE 1 WHEN strict_block_count THEN 'together' WHEN block_count THEN 'across_aisle' ELSE 'split' END"
    return (
        lookup(
            party_masks,
            build_cabin_sections(seats),
            ["aircraft_id", "section"],
            "inner",
        )
        .groupBy("booking_number")
        .agg(
            seat_count.alias("seat_count"),
            (seat_count - count_set_bits("held & shiftright(held, 1) & pairs")).alias(
                "block_count"
            ),
            (
                seat_count - count_set_bits("held & shiftright(held, 1) & strict_pairs")
            ).alias("strict_block_count"),
        )
        .where("seat_count > 1")
        .withColumn("seating", expr(seating_sql))
    )


def passenger_lists(
    passengers: DataFrame, bookings: DataFrame, flights: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return the deduplicated passenger rows of each dated flight, numbered in seat order with nulls last."""
    flight_passengers = (
        get_flight_passengers(
            flights.where("flight_date IS NOT NULL"), passengers, bookings
        )
        .join(seats, ["seat_id", "aircraft_id"], "left")
        .select(
            *(column for column in PASSENGER_LIST_SCHEMA if column != "list_number")
        )
        .distinct()
    )
    sort_order = [
        asc_nulls_last(name)
        for name in (
            "seat_id",
            "booking_number",
            "person_id",
            "person_name",
            "price_id",
        )
    ]
    return number_within(
        flight_passengers, ["flight_date", "flight_code"], sort_order, "list_number"
    ).select(*PASSENGER_LIST_SCHEMA)


def write_passenger_lists(
    lists_df: DataFrame, lists_dir: str, day: date | None = None
) -> None:
    """Write the lists partitioned by flight date, replacing the partition for ``day``, or all partitions if it is None.

    Nothing is deleted: replaced partitions are archived under ``_exports``, which readers ignore.
    """
    output_dir = Folder(lists_df.sparkSession, lists_dir)
    staging_dir = output_dir / f"_exports/{uuid.uuid4().hex}"
    sorted_df = lists_df.sortWithinPartitions(
        "flight_date", "flight_code", "list_number"
    )
    sorted_df.write.partitionBy("flight_date").parquet((staging_dir / "new").path)
    stale_partitions = {
        name
        for name in output_dir.names()
        if name.startswith(f"flight_date={day or ''}")
    }
    new_partitions = set((staging_dir / "new").names())
    for name in sorted(stale_partitions | new_partitions):
        if name in stale_partitions:
            (output_dir / name).move_to(staging_dir / f"replaced/{name}")
        if name in new_partitions:
            (staging_dir / f"new/{name}").move_to(output_dir / name)


def read_passenger_lists(spark: SparkSession, lists_dir: str) -> DataFrame:
    """Read exported passenger lists. Filtering on ``flight_date`` enables partition pruning."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in PASSENGER_LIST_SCHEMA.items()
    )
    return spark.read.schema(schema).parquet(lists_dir).select(*PASSENGER_LIST_SCHEMA)
