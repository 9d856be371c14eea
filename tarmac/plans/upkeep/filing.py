"""Write store snapshots partitioned by flight date, and run seat searches against them."""

from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tarmac.operators.joins import union_by_name
from tarmac.plans.flights.routes import FLIGHT_LOOKUP_KEY, build_flight_lookup
from tarmac.plans.seats.search import join_search_results, precompute_results_from_map
from tarmac.plans.seats.seat_maps import build_empty_seat_map, take_seats
from tarmac.session import shuffle_partitions_for
from tarmac.sources.day_files import (
    ROWS_PER_BUCKET,
    PARTITION_COLUMNS,
    DayFiles,
    compute_bucket_count,
    date_partition_name,
    matches_flight_date,
)
from tarmac.sources.scratch import materialize
from tarmac.sources.store import Store

_SNAPSHOT_DIR = "by_date"
_COUNT_COLUMNS = {
    "flights": "flight_count",
    "bookings": "booking_count",
    "passengers": "passenger_rows",
}

# Rewrite the full snapshot once the passenger rows require this multiple of the current bucket count.
_REBUCKET_FACTOR = 2


def write_date_snapshot(store: Store) -> DayFiles:
    """Write a date-partitioned snapshot of the store's current flights, bookings and passengers."""
    store.require_no_pending_loads()
    return DayFiles.write(store.root / _SNAPSHOT_DIR, store, parts=_parts(store))


def refresh_snapshot(store: Store) -> DayFiles:
    """Incrementally refresh the latest snapshot, rewriting only the date partitions affected by later loads.

    Nothing is written if there are no new loads. A full snapshot is written if none exists yet, if a job has replaced
    or deleted rows, or if the data has outgrown the bucket count.
    """
    store.require_no_pending_loads()
    snapshot = DayFiles.latest(store.root / _SNAPSHOT_DIR)
    current_parts = _parts(store)
    snapshot_parts = snapshot.contents.parts if snapshot else {}
    if snapshot_parts == current_parts:
        return snapshot
    if not snapshot_parts or any(
        snapshot_parts[table] - current_parts[table] for table in current_parts
    ):
        return write_date_snapshot(store)
    new_rows = {
        table: store.read_parts(
            table, sorted(current_parts[table] - snapshot_parts[table])
        )
        for table in current_parts
    }
    passenger_rows = snapshot.contents.passenger_rows + new_rows["passengers"].count()
    if (
        compute_bucket_count(store.spark, passenger_rows)
        >= _REBUCKET_FACTOR * snapshot.buckets
    ):
        return write_date_snapshot(store)
    return snapshot.add(new_rows, parts=current_parts)


def _parts(store: Store) -> dict[str, set[str]]:
    return {table: set(store.parts(table)) for table in PARTITION_COLUMNS}


def get_or_create_snapshot(store: Store) -> DayFiles:
    """Return the store's latest snapshot, creating one if none exists."""
    return DayFiles.latest(store.root / _SNAPSHOT_DIR) or write_date_snapshot(store)


def search_snapshot(
    snapshot: DayFiles, searches: DataFrame, seats: DataFrame, day: date | None = None
) -> DataFrame:
    """Run all searches, or those for ``day`` against that partition only. Results retain ``flight_date``."""
    if day is not None:
        searches = searches.where(matches_flight_date(day))
    search_keys = searches.select(*FLIGHT_LOOKUP_KEY).distinct()
    flight_lookup = build_flight_lookup(
        snapshot.read("flights")
        .where(matches_flight_date(day))
        .join(search_keys, list(FLIGHT_LOOKUP_KEY), "left_semi")
    )
    shuffle_context = (
        shuffle_partitions_for(snapshot.spark, snapshot.buckets * ROWS_PER_BUCKET)
        if day is None
        else nullcontext()
    )
    with shuffle_context, snapshot.seats_held(day) as occupied_seats:
        results = materialize(
            precompute_results_from_map(
                take_seats(build_empty_seat_map(flight_lookup, seats), occupied_seats),
                seats,
            )
        )
    return join_search_results(searches, results, "flight_date")


def compute_daily_counts(snapshot: DayFiles, search_results: DataFrame) -> DataFrame:
    """Count each snapshot table's rows, searches and searches that found a pair, per flight date (including null)."""
    return _count_per_day(
        snapshot,
        search_results.selectExpr(
            "flight_date", "1 AS search_count", "first_seat AS found_count"
        ),
    )


def report_rewritten_partitions(snapshot: DayFiles) -> DataFrame:
    """Count each table's rows per flight date (including null), and flag the partitions this snapshot rewrote."""
    return _count_per_day(snapshot).withColumn(
        "rewritten", date_partition_name().isin(snapshot.own_days())
    )


def _count_per_day(snapshot: DayFiles, *extra_dfs: DataFrame) -> DataFrame:
    table_dfs = (
        snapshot.read(table).selectExpr("flight_date", f"1 AS {column}")
        for table, column in _COUNT_COLUMNS.items()
    )
    rows = union_by_name([*table_dfs, *extra_dfs])
    return rows.groupBy("flight_date").agg(
        *(count(column).alias(column) for column in rows.columns[1:])
    )
