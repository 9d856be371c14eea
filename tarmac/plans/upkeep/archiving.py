"""Move past flights and their dependent rows from the live tables to a monthly archive."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_distinct, date_format

from tarmac.operators.joins import lookup, union_by_name
from tarmac.session import concurrently, shuffle_partitions_for
from tarmac.sources.store import Store

# The join key that links each table's rows to a flight. Child tables are listed before their parents.
JOIN_KEYS = {
    "passengers": "booking_number",
    "flight_crews": "flight_code",
    "bookings": "flight_code",
    "flights": "flight_code",
}

# Probing with this many past flights or bookings almost always detects rows to archive, without a shuffle.
_PROBE_SIZE = 1000


def archive_flights(
    store: Store, cutoff: date, tables: Sequence[str] = tuple(JOIN_KEYS)
) -> None:
    """Archive the flights dated before ``cutoff``, partitioned by flight month.

    Child rows are archived before their parents, so a live row never references an archived one, and an interrupted
    run can be completed by rerunning it.
    """
    store.require_no_pending_loads()
    flown = store.flights.where(col("flight_date") < cutoff)
    flown = flown.select(
        "flight_code", date_format("flight_date", "yyyy-MM").alias("month")
    )
    for table in tables:
        store.file_archived(table)
    with shuffle_partitions_for(store.spark, store.passengers.count()):
        needs_archiving = concurrently(
            store.spark,
            *(partial(_has_flown_rows, store, table, flown) for table in tables),
        )
        store.archive_rows(
            {
                table: _with_archive_month(store, table, flown)
                for table in compress(tables, needs_archiving)
            }
        )


def _with_archive_month(store: Store, table: str, flown: DataFrame) -> DataFrame:
    """Return all rows of a table with a ``month`` column, which is null unless the row's flight is in ``flown``."""
    join_key = JOIN_KEYS[table]
    month_lookup = (
        flown
        if join_key == "flight_code"
        else lookup(store.bookings, flown, "flight_code", "inner")
    )
    return lookup(store.read(table), month_lookup.select(join_key, "month"), join_key)


def _has_flown_rows(store: Store, table: str, flown: DataFrame) -> bool:
    """Check whether a table has rows to archive. Run the full join only if a small sample of keys has no match."""
    join_key = JOIN_KEYS[table]
    sample = flown.limit(_PROBE_SIZE)
    if join_key != "flight_code":
        sample = store.bookings.join(
            broadcast(sample), "flight_code", "left_semi"
        ).limit(_PROBE_SIZE)
    if not store.read(table).join(broadcast(sample), join_key, "left_semi").isEmpty():
        return True
    return (
        not _with_archive_month(store, table, flown)
        .where("month IS NOT NULL")
        .isEmpty()
    )


def count_live_and_archived_rows(store: Store) -> DataFrame:
    """Count each table's rows and distinct flight or booking keys, for the live data and each archived month."""
    rows = union_by_name(
        union_by_name([store.read(table), store.archive(table)]).selectExpr(
            f"'{table}' AS table_name",
            "coalesce(month, 'live') AS place",
            f"{join_key} AS link",
        )
        for table, join_key in JOIN_KEYS.items()
    )
    count_exprs = count("*").alias("row_count"), count_distinct("link").alias(
        "link_count"
    )
    return rows.groupBy("table_name", "place").agg(*count_exprs)
