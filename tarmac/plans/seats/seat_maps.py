"""Bitmask seat maps that store the state of every seat on every flight, at one bit per seat.

The product of flights and seats is the largest dataset in the seat jobs, so it is never shuffled as rows. Seat ids
are grouped into sections of 32, and the map has one row per flight and cabin section, with four bitmasks:

``seats``
    the seat belongs to the flight's aircraft
``vacant``
    the seat is in ``seats`` and no passenger holds it on this flight
``pairs``
    the seat and the one with the next id are both vacant and in the same row
``strict_pairs``
    the seat is in ``pairs`` and the pair does not cross the aisle

A flight with an unknown aircraft has one row of empty masks. Seat ids must be consecutive across each cabin row.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, count, expr, try_sum

from tarmac.operators.joins import lookup
from tarmac.plans.bookings.parties import get_booked_passengers
from tarmac.sources.tables import Tables

# The seat_placement of an aisle seat. Two consecutive aisle seats in a row are on opposite sides of the aisle.
AISLE = "a"

FLIGHT_SECTION_KEY = ["flight_code", "section"]
MASK_COLUMNS = ("seats", "vacant", "pairs", "strict_pairs")

_SECTION_BITS = 5
_SEATS_PER_SECTION = 1 << _SECTION_BITS


def locate_seats(df: DataFrame) -> DataFrame:
    """Add the ``section`` of each row's ``seat_id``, and its ``bit`` in that section's masks."""
    return df.selectExpr(
        "*", f"{_section_sql('seat_id')} AS section", f"{_bit_sql('seat_id')} AS bit"
    )


def locate_held_seats(df: DataFrame) -> DataFrame:
    """Like ``locate_seats``, but emit an extra row, flagged ``is_echo``, for the first seat of a section.

    The extra row maps to the 33rd bit of the previous section, so that pairs spanning the boundary can be checked.
    """
    exploded_df = locate_seats(df).selectExpr(
        "*", "explode(IF(bit = 1, array(false, true), array(false))) AS is_echo"
    )
    return exploded_df.withColumns(
        {
            "section": expr("IF(is_echo, section - 1, section)"),
            "bit": expr(f"IF(is_echo, {1 << _SEATS_PER_SECTION}, bit)"),
        }
    )


def build_held_masks(
    holdings: DataFrame, group_columns: Sequence[str] = ("flight_code",)
) -> DataFrame:
    """Aggregate non-null ``seat_id`` values into one ``held`` mask per group and section. Duplicates have no effect."""
    seat_bits = locate_held_seats(holdings.where("seat_id IS NOT NULL"))
    return seat_bits.groupBy(*group_columns, "section").agg(bit_or("bit").alias("held"))


def aggregate_section_loads(holdings: DataFrame) -> DataFrame:
    """Aggregate ``passenger_rows`` and the ``held`` and ``crowded`` (possible duplicate) masks per flight and section.

    The sum of the bits minus their bitwise OR leaves exactly the seats held twice. A third holder causes a carry,
    in which case all held seats in the section are flagged as crowded. Rows without a seat have a null section.
    """
    return (
        locate_seats(holdings)
        .groupBy(*FLIGHT_SECTION_KEY)
        .agg(
            count("*").alias("passenger_rows"),
            bit_or("bit").alias("held"),
            try_sum("bit").alias("sum"),
        )
        .withColumn(
            "crowded",
            expr(
                "IF(bit_count(held) + bit_count(sum - held) = passenger_rows, sum - held, held)"
            ),
        )
        .drop("sum")
    )


def build_cabin_sections(seats: DataFrame) -> DataFrame:
    """Build the masks for each aircraft and section with all seats vacant."""
    next_seats = seats.selectExpr(
        "try_subtract(seat_id, 1) AS seat_id",
        "aircraft_id",
        "seat_row AS next_row",
        "seat_placement AS next_placement",
    )
    crosses_aisle_sql = f"seat_placement <=> '{AISLE}' AND next_placement <=> '{AISLE}'"
    return (
        locate_seats(seats)
        .join(next_seats, ["seat_id", "aircraft_id"], "left")
        .groupBy("aircraft_id", "section")
        .agg(
            expr("bit_or(bit) AS seats"),
            expr("bit_or(bit) AS vacant"),
            expr("bit_or(IF(seat_row = next_row, bit, 0)) AS pairs"),
            expr(
                f"bit_or(IF(seat_row = next_row AND NOT ({crosses_aisle_sql}), bit, 0)) AS strict_pairs"
            ),
        )
    )


def build_empty_seat_map(flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Build a seat map with all seats vacant, preserving the columns of ``flights``."""
    return lookup(flights, build_cabin_sections(seats), "aircraft_id").fillna(
        0, MASK_COLUMNS
    )


def remove_held(seat_map: DataFrame) -> DataFrame:
    """Clear each row's ``held`` seats from its ``vacant`` mask, along with any pairs that include them."""
    not_held_sql = "~coalesce(held, 0)"
    neither_held_sql = f"{not_held_sql} & shiftright({not_held_sql}, 1)"
    return seat_map.withColumns(
        {
            "vacant": expr(f"vacant & {not_held_sql}"),
            "pairs": expr(f"pairs & {neither_held_sql}"),
            "strict_pairs": expr(f"strict_pairs & {neither_held_sql}"),
        }
    ).drop("held")


def take_seats(seat_map: DataFrame, holdings: DataFrame) -> DataFrame:
    """Mark each ``flight_code`` and ``seat_id`` in ``holdings`` as held. Seats on other aircraft are ignored."""
    return remove_held(
        seat_map.join(build_held_masks(holdings), FLIGHT_SECTION_KEY, "left")
    )


def build_seat_map(
    flights: DataFrame, seats: DataFrame, bookings: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Build a seat map with all bookings applied, preserving the columns of ``flights``."""
    return take_seats(
        build_empty_seat_map(flights, seats),
        get_booked_passengers(passengers, bookings),
    )


def build_stored_seat_map(tables: Tables) -> DataFrame:
    return build_seat_map(
        tables.flights, tables.aircraft_seats, tables.bookings, tables.passengers
    )


def count_set_bits(mask: str) -> Column:
    """Return an aggregate expression that counts a mask's set bits (seats or pairs) across seat map rows."""
    return expr(f"sum(bit_count({mask}))")


def min_seat_id(mask: str) -> Column:
    """Return an aggregate expression for a mask's lowest seat id across seat map rows (null if no bit is set)."""
    return expr(f"min({lowest_seat_sql('section', mask)})")


def lowest_seat_sql(section: str, mask: str) -> str:
    """Return SQL for the lowest seat id in a section's mask (null if the mask is empty)."""
    return f"IF({mask} = 0, NULL, {section} * {_SEATS_PER_SECTION} + bit_count(~{mask} & ({mask} - 1)))"


def seat_bit_sql(section: str, seat_id: str) -> str:
    """Return SQL for a seat's bit in a section's masks (0 if the seat is in another section)."""
    return f"IF({_section_sql(seat_id)} = {section}, {_bit_sql(seat_id)}, 0)"


def iter_seat_ids(section: int, mask: int) -> Iterator[int]:
    """Yield the seat ids in a section's mask in ascending order, for use in executor-side code."""
    while mask:
        yield section * _SEATS_PER_SECTION + (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _section_sql(seat_id: str) -> str:
    return f"shiftright({seat_id}, {_SECTION_BITS})"


def _bit_sql(seat_id: str) -> str:
    return f"shiftleft(1L, CAST({seat_id} & {_SEATS_PER_SECTION - 1} AS INT))"
