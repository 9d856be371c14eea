"""Streaming queries that answer seat searches and update the seat inventory from passenger records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.joins import prefilter_by_batch
from tarmac.plans.bookings.parties import get_booked_passengers
from tarmac.plans.seats.search import join_search_results
from tarmac.plans.seats.seat_maps import (
    FLIGHT_SECTION_KEY,
    MASK_COLUMNS,
    count_set_bits,
    min_seat_id,
    build_held_masks,
    remove_held,
)
from tarmac.sources.folders import Folder
from tarmac.sources.scratch import materialize_counted
from tarmac.streaming.sinks import AVAILABLE_NOW, Trigger, UpsertTable, for_each_batch


def answer_continuously(
    searches: DataFrame,
    prepared: DataFrame,
    output: Folder,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join searches to the precomputed results in ``prepared`` and write one folder per micro-batch.

    The join runs inside ``foreachBatch`` because a streaming join cannot split partitions skewed by a popular flight.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (output / f"answers/{batch_id:09d}").publish(
            join_search_results(batch_df, prepared)
        )

    return for_each_batch(searches, output / "progress", process_batch, trigger)


def read_answers(output: Folder) -> DataFrame:
    return (output / "answers").read()


def inventory_table(output: Folder) -> UpsertTable:
    """Return the per-flight table of ``seats_held``, ``seats_vacant``, ``first_seat`` and seat map ``sections``."""
    return UpsertTable(output / "inventory", ["flight_code"])


def track_seat_inventory(
    passengers: DataFrame,
    bookings: DataFrame,
    seat_map: DataFrame,
    output: Folder,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Initialise the inventory from ``seat_map``, then upsert the flights affected by each ``passengers`` batch.

    The table is the only state. Holding a seat is idempotent, so duplicate rows need no deduplication state.
    Bookings and inventory are prefiltered by the batch's keys at scan time, so only affected rows are shuffled.
    """
    inventory = inventory_table(output)
    inventory.upsert(_summarise_inventory(seat_map), 0)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_bookings = prefilter_by_batch(
            bookings, batch_df, batch_df.count(), ["booking_number"]
        )
        held_masks, section_count = materialize_counted(
            build_held_masks(get_booked_passengers(batch_df, batch_bookings))
        )
        affected_df = prefilter_by_batch(
            inventory.read(), held_masks, section_count, ["flight_code"]
        )
        affected_df = affected_df.join(
            held_masks, "flight_code", "left_semi"
        ).selectExpr("flight_code", "inline(sections)")
        inventory.upsert(
            _summarise_inventory(
                remove_held(affected_df.join(held_masks, FLIGHT_SECTION_KEY, "left"))
            ),
            batch_id + 1,
        )

    return for_each_batch(
        passengers.select("booking_number", "seat_id"),
        output / "progress",
        upsert_batch,
        trigger,
    )


def _summarise_inventory(seat_map: DataFrame) -> DataFrame:
    return seat_map.groupBy("flight_code").agg(
        count_set_bits("seats & ~vacant").alias("seats_held"),
        count_set_bits("vacant").alias("seats_vacant"),
        min_seat_id("strict_pairs").alias("first_seat"),
        collect_list(struct("section", *MASK_COLUMNS)).alias("sections"),
    )
