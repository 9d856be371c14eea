"""Derive vacant seats, adjacent pairs and contiguous blocks from the seat map."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tarmac.plans.seats.seat_maps import (
    count_set_bits,
    min_seat_id,
    locate_seats,
    take_seats,
)


def disallows_cross_aisle() -> Column:
    """Return a predicate that is true when ``query_mode`` is 1 or null, the modes that exclude cross-aisle pairs."""
    return expr("coalesce(query_mode, 1) = 1")


def apply_aisle_mode(seat_map: DataFrame) -> DataFrame:
    """Add an ``allowed`` mask of the pairs permitted by each row's ``query_mode``."""
    return seat_map.withColumn(
        "allowed",
        when(disallows_cross_aisle(), col("strict_pairs")).otherwise(col("pairs")),
    )


def expand_aisle_modes(seat_map: DataFrame) -> DataFrame:
    """Explode each row into ``query_mode`` 0 and 1, adding the ``allowed`` pair mask for each mode."""
    return apply_aisle_mode(
        seat_map.selectExpr("*", "explode(array(0, 1)) AS query_mode")
    )


def vacant_seats(seat_map: DataFrame, seats: DataFrame) -> DataFrame:
    """Return one row per flight and vacant seat, with a 1-based ``vacancy_rank`` by seat id within the flight."""
    preceding_window = (
        Window.partitionBy("flight_code")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sections_with_offsets = seat_map.withColumn(
        "vacant_before", count_set_bits("vacant").over(preceding_window)
    )
    rank = expr("coalesce(vacant_before, 0) + bit_count(vacant & (bit - 1)) + 1")
    return _explode_seat_mask(sections_with_offsets, seats, "vacant").withColumn(
        "vacancy_rank", rank
    )


def adjacent_seat_pairs(seat_map: DataFrame, seats: DataFrame) -> DataFrame:
    """Return one row per flight and vacant pair, including overlapping pairs.

    ``is_disjoint`` flags the pairs that a non-overlapping scan of the vacant seats also finds: the first seat
    with the second, the third with the fourth, and so on.
    """
    return (
        vacant_seats(seat_map, seats)
        .where("pairs & bit != 0")
        .selectExpr(
            "flight_code",
            "seat_id AS first_seat",
            "seat_id + 1 AS second_seat",
            "seat_row",
            "strict_pairs & bit = 0 AS crosses_aisle",
            "vacancy_rank & 1 = 1 AS is_disjoint",
        )
    )


def find_first_seat_pair(seat_map: DataFrame, *flight_columns: str) -> DataFrame:
    """Return the allowed pair with the lowest seat id and the allowed pair count, per flight and aisle mode."""
    return (
        expand_aisle_modes(seat_map)
        .groupBy("flight_code", *flight_columns, "query_mode")
        .agg(
            count_set_bits("allowed").alias("pair_count"),
            min_seat_id("allowed").alias("first_seat"),
        )
        .withColumn("second_seat", col("first_seat") + 1)
    )


def compare_disjoint_pair_search(flights: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare each flight's first pair from a sliding-window scan with its first pair from a non-overlapping scan."""
    first_pairs = pairs.groupBy("flight_code").agg(
        expr("min(IF(is_disjoint, first_seat, NULL)) AS disjoint_first_seat"),
        F.min("first_seat").alias("sliding_first_seat"),
    )
    verdict_sql = """CASE WHEN sliding_first_seat IS NULL THEN 'none'
                      WHEN disjoint_first_seat IS NULL THEN 'missed'
                      WHEN disjoint_first_seat = sliding_first_seat THEN 'same'
                      ELSE 'later' END"""
    return (
        flights.select("flight_code")
        .join(first_pairs, "flight_code", "left")
        .withColumn("verdict", expr(verdict_sql))
    )


def vacant_seat_blocks(seat_map: DataFrame, seats: DataFrame) -> DataFrame:
    """Return the maximal blocks of two or more contiguous vacant seats in a cabin row, per flight and aisle mode.

    Runs are extracted from each section's mask, then merged across section boundaries (gaps and islands): runs in
    one block have the same start once the cumulative length of the cabin row's preceding runs is subtracted.
    """
    run_starts = expand_aisle_modes(seat_map).withColumn(
        "starts", expr("allowed & ~shiftleft(allowed, 1)")
    )
    runs = _explode_seat_mask(run_starts, seats, "starts").withColumn(
        "links", expr("bit_count(allowed & ~(allowed + bit))")
    )
    seat_row_key = ("flight_code", "query_mode", "seat_row")
    cumulative_links = F.sum("links").over(
        Window.partitionBy(*seat_row_key).orderBy("seat_id")
    )
    return (
        runs.withColumn("block", expr("seat_id + links") - cumulative_links)
        .groupBy(*seat_row_key, "block")
        .agg(F.min("seat_id").alias("first_seat"), F.sum("links").alias("links"))
        .selectExpr(
            "flight_code",
            "query_mode",
            "first_seat",
            "first_seat + links AS last_seat",
            "seat_row",
            "links + 1 AS seat_count",
        )
    )


def compare_pair_counts(seat_map: DataFrame, new_holdings: DataFrame) -> DataFrame:
    """Count each flight's vacant pairs before and after the seats in ``new_holdings`` are taken."""
    updated_seat_map = take_seats(
        seat_map.withColumn("earlier_pairs", col("pairs")), new_holdings
    )
    return updated_seat_map.groupBy("flight_code").agg(
        count_set_bits("earlier_pairs").alias("pairs_before"),
        count_set_bits("pairs").alias("pairs_after"),
    )


def _explode_seat_mask(seat_map: DataFrame, seats: DataFrame, mask: str) -> DataFrame:
    """Expand a mask to one row per seat. The fan-out happens only after the seat map's last shuffle."""
    sections = seat_map.where(f"{mask} != 0")
    return sections.join(locate_seats(seats), ["aircraft_id", "section"]).where(
        f"{mask} & bit != 0"
    )
