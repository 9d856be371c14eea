"""Entry points that run a streaming job until it has caught up and return all of its output so far.

With ``inbox_dir``, a job processes the files that have arrived in ``inbox_dir/TABLE`` since its last run. Without
it, the table in ``data_dir`` is replayed in several batches, with a query restart between them. Output and
checkpoints are stored in ``store_dir`` or, by default, a new scratch folder. Until the first file arrives, most jobs
have no output and raise ``FileNotFoundError``.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from tarmac.functions.manifests import extract_records
from tarmac.functions.times import epoch_microsecond
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.verdicts import filter_accepted
from tarmac.plans.bookings.held_pairs import book_held_pairs
from tarmac.plans.bookings.round_trips import BOOK_ROUND_TRIPS, new_bookings
from tarmac.plans.crews.loading import ASSIGN_CREW_PAIRS, select_staff_inserts
from tarmac.plans.flights.admission import ADMIT_FLIGHTS
from tarmac.plans.flights.routes import build_flight_lookup
from tarmac.plans.seats.search import precompute_search_results
from tarmac.plans.seats.seat_maps import (
    build_seat_map,
    build_empty_seat_map,
    build_stored_seat_map,
)
from tarmac.session import concurrently, shuffle_partitions_for
from tarmac.sources.scratch import materialize, materialize_counted
from tarmac.sources.store import Store
from tarmac.streaming import demand, holds, seats
from tarmac.streaming.inboxes import (
    run_until_caught_up,
    open_inbox,
    create_aligned_replays,
    run_stream,
)
from tarmac.streaming.sinks import (
    append_to_folder,
    load_continuously,
    read_appended,
    stream_appended,
)


def admit_flights_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Validate incoming flights, storing valid rows and quarantining the rest exactly once."""
    store = Store(spark, data_dir, store_dir)
    inbox = open_inbox(store, "flight_inserts", inbox_dir)
    run_until_caught_up(
        [inbox],
        partial(
            load_continuously, ADMIT_FLIGHTS, inbox.stream(keep_copies=True), store
        ),
    )
    accepted = store.flights.select("flight_code").join(
        filter_accepted(store.journal(ADMIT_FLIGHTS.name)), "flight_code"
    )
    validation_results = accepted.unionByName(store.quarantine(ADMIT_FLIGHTS.name))
    return validation_results.select("row_id", "reason", "message", "flight_code")


def book_round_trips_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Book incoming round trips, with duplicate checks and booking numbers that carry over between micro-batches."""
    store = Store(spark, data_dir, store_dir)
    inbox = open_inbox(store, "booking_requests", inbox_dir, in_key_order=True)
    run_until_caught_up(
        [inbox],
        partial(
            load_continuously, BOOK_ROUND_TRIPS, inbox.stream(keep_copies=True), store
        ),
    )
    passenger_count = (
        size(extract_records("manifest")).cast("bigint").alias("passenger_rows")
    )
    legs = new_bookings(filter_accepted(store.journal(BOOK_ROUND_TRIPS.name)))
    return legs.select(
        "request_id", "leg", "flight_code", "booking_number", passenger_count
    )


def assign_crews_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Load incoming crew assignments, enforcing unique (flight, employee) pairs. Supplied IDs are ignored."""
    store = Store(spark, data_dir, store_dir)
    inbox = open_inbox(store, "staff_inserts", inbox_dir, in_key_order=True)
    crew_inserts = select_staff_inserts(inbox.stream(keep_copies=True), "flight_crews")
    run_until_caught_up(
        [inbox], partial(load_continuously, ASSIGN_CREW_PAIRS, crew_inserts, store)
    )
    return store.journal(ASSIGN_CREW_PAIRS.name).select(
        "row_id", "reason", "flight_crew_id"
    )


def find_seat_pairs_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Answer each incoming seat search exactly once, using results precomputed at job startup."""
    store = Store(spark, data_dir, store_dir)
    output = store.root / "streams/seat_answers"
    search_results = precompute_search_results(
        build_flight_lookup(store.flights),
        store.aircraft_seats,
        store.bookings,
        store.passengers,
    )
    inbox, search_results = concurrently(
        spark,
        partial(open_inbox, store, "seat_requests", inbox_dir),
        partial(materialize, search_results),
    )
    run_until_caught_up(
        [inbox],
        partial(seats.answer_continuously, inbox.stream(), search_results, output),
    )
    return seats.read_answers(output)


def hold_seat_pairs_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
    hold_minutes: int = holds.HOLD_MINUTES,
    lateness_minutes: int = 0,
    complete_until: datetime | None = None,
) -> DataFrame:
    """Hold the seat pair offered to each incoming search until a booking request confirms it or it expires.

    A search is emitted once its outcome is final. At the end of a replay, all remaining holds expire.
    """
    store = Store(spark, data_dir, store_dir)
    output = store.root / "streams/seat_holds"
    time_cols = {"seat_requests": "requested_at", "booking_requests": "time_of_booking"}
    if inbox_dir:
        inboxes = [open_inbox(store, table, inbox_dir) for table in time_cols]
        streams = [
            inbox.stream(keep_copies=True, batch_bytes=holds.BATCH_BYTES)
            for inbox in inboxes
        ]
        end_replay = None
    else:
        inboxes = create_aligned_replays(store, time_cols, holds.BATCH_BYTES)
        streams = [inbox.stream(keep_copies=True) for inbox in inboxes]
        # Send the final heartbeat with the last delivery, since a separate micro-batch would reload all state.
        end_replay = partial(
            holds.declare_complete, output / "ticks", lit(holds.END_OF_TIME)
        )

    seat_map = build_seat_map(
        build_flight_lookup(store.flights),
        store.aircraft_seats,
        store.bookings,
        store.passengers,
    )
    durations = timedelta(minutes=hold_minutes), timedelta(minutes=lateness_minutes)
    with shuffle_partitions_for(spark, store.passengers.count()):
        cabins, num_flights = materialize_counted(holds.get_available_cabins(seat_map))
    num_groups = holds.get_or_init_group_count(output / "groups", num_flights)
    outcomes = holds.hold_seat_pairs(
        *streams,
        broadcast_if_small(cabins, num_flights),
        output / "ticks",
        *durations,
        num_groups
    )
    start_query = partial(append_to_folder, outcomes, output)
    run_until_caught_up(inboxes, start_query, all_delivered=end_replay)
    if inbox_dir and complete_until:
        complete_until_us = epoch_microsecond(
            lit(complete_until.isoformat()).cast("timestamp_ntz")
        )
        holds.declare_complete(output / "ticks", complete_until_us)
        run_stream(inboxes, start_query)
    return read_appended(output, outcomes.schema)


def book_confirmed_holds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
    hold_minutes: int = holds.HOLD_MINUTES,
    lateness_minutes: int = 0,
    complete_until: datetime | None = None,
) -> DataFrame:
    """Update the seat holds, then book each confirming request exactly once, seating its party in the held pair."""
    store = Store(spark, data_dir, store_dir)
    outcomes = hold_seat_pairs_stream(
        spark,
        data_dir,
        store.root.path,
        inbox_dir,
        hold_minutes,
        lateness_minutes,
        complete_until,
    )
    requests = (
        open_inbox(store, "booking_requests", inbox_dir).arrived()
        if inbox_dir
        else store.booking_requests
    )
    return book_held_pairs(store, outcomes, requests)


def seat_inventory_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update each flight's occupied and vacant seats and first pair not split by an aisle as passenger rows arrive."""
    store = Store(spark, data_dir, store_dir)
    inbox = open_inbox(store, "passengers", inbox_dir)
    output = store.root / "streams/seat_inventory"
    # A live inbox is incremental on top of the stored passengers, whereas a replay delivers the full table.
    initial_seat_map = (
        build_stored_seat_map(store)
        if inbox_dir
        else build_empty_seat_map(store.flights, store.aircraft_seats)
    )
    run_until_caught_up(
        [inbox],
        partial(
            seats.track_seat_inventory,
            inbox.stream(),
            store.bookings,
            initial_seat_map,
            output,
        ),
    )
    return seats.inventory_table(output).read().drop("sections")


def booking_rate_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Count deduplicated booking requests and their travellers per hour and card issuer, including late rows."""
    store = Store(spark, data_dir, store_dir)
    inbox = open_inbox(store, "booking_requests", inbox_dir)
    output = store.root / "streams/booking_rate"
    run_until_caught_up(
        [inbox], partial(demand.track_booking_rate, inbox.stream(), output)
    )
    return demand.hourly_table(output).read()


def search_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Sessionize incoming seat searches into bursts per flight, separated by gaps of more than 15 minutes."""
    store = Store(spark, data_dir, store_dir)
    inbox = open_inbox(store, "seat_requests", inbox_dir)
    output = store.root / "streams/search_bursts"
    run_until_caught_up(
        [inbox], partial(demand.track_search_bursts, inbox.stream(), output)
    )
    return demand.burst_table(output).read()


def search_to_booking_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Join incoming seat searches to booking requests for the same flight made within the next 30 minutes."""
    store = Store(spark, data_dir, store_dir)
    intermediate_dir = store.root / "streams/searched_flights"
    output = store.root / "streams/search_matches"
    search_inbox, request_inbox, lookup_and_count = concurrently(
        spark,
        partial(open_inbox, store, "seat_requests", inbox_dir),
        partial(open_inbox, store, "booking_requests", inbox_dir),
        partial(materialize_counted, build_flight_lookup(store.flights)),
    )
    enriched_searches = demand.searched_flights(
        search_inbox.stream(keep_copies=True), broadcast_if_small(*lookup_and_count)
    )
    deduped_searches = stream_appended(
        intermediate_dir, enriched_searches.schema
    ).dropDuplicates(["request_id"])
    matches = demand.match_searches_to_requests(
        deduped_searches, request_inbox.stream()
    )
    query_starters = partial(
        append_to_folder, enriched_searches, intermediate_dir
    ), partial(append_to_folder, matches, output)
    run_until_caught_up([search_inbox, request_inbox], *query_starters)
    return read_appended(output, matches.schema)
