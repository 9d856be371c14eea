"""Entry points for store maintenance. Those that write take a ``store_dir``, defaulting to a new scratch directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import inclusions, unique_sets
from tarmac.plans.bookings.round_trips import BOOK_ROUND_TRIPS
from tarmac.plans.flights.admission import ADMIT_FLIGHTS
from tarmac.plans.upkeep import (
    archiving,
    audits,
    discovery,
    filing,
    inboxes,
    retries,
    seasons,
)
from tarmac.session import concurrently
from tarmac.sources.schemas import STORED_TABLES
from tarmac.sources.store import Store
from tarmac.sources.tables import Source, open_tables, scan_table


def create_airline_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create the eight tables, append the input rows unchanged, and profile the stored data.

    Raises ``FileExistsError`` if any of the tables already exists in the store.
    """
    store = Store(spark, data_dir, store_dir)

    def initialize_table(table: str) -> None:
        store.create_table(table)
        store.append_rows(table, scan_table(spark, data_dir, table), "input")

    concurrently(spark, *(partial(initialize_table, table) for table in STORED_TABLES))
    return audits.profile_columns(store)


def run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
) -> DataFrame:
    """Process all four inboxes against one copy of the tables, and count the outcomes of each job.

    Repeating the call after an interruption resumes without rerunning completed jobs.
    """
    store = Store(spark, data_dir, store_dir)
    report, _ = concurrently(
        spark,
        partial(inboxes.work_off_inboxes, store, load),
        partial(store.copy_tables, *STORED_TABLES),
    )
    return report


def retry_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
) -> DataFrame:
    """Load late-arriving flights and new employees, then store quarantined crews and round trips that are now valid.

    Crews and round trips are loaded first, unless the store already has them under the name ``load``.
    """
    return retries.load_and_recover(Store(spark, data_dir, store_dir), load)


def archive_flown_flights(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: date = date(2024, 3, 18),
    trial_cutoff: date = date(2024, 2, 15),
) -> DataFrame:
    """Move the flights before a cutoff, with their bookings, passengers and crews, into a monthly archive.

    Flights before ``trial_cutoff`` are archived first, in a run that exercises recovery: it stops between two tables
    and restarts from the state on disk. Returns row counts for the live tables and each archived month.
    """
    interrupted_store = Store(spark, data_dir, store_dir)
    trial_cutoff = min(trial_cutoff, cutoff)
    archiving.archive_flights(interrupted_store, trial_cutoff, tables=["passengers"])
    restarted_store = Store(spark, data_dir, interrupted_store.root.path)
    for run_cutoff in sorted({trial_cutoff, cutoff}):
        archiving.archive_flights(restarted_store, run_cutoff)
    return archiving.count_live_and_archived_rows(restarted_store)


def close_season(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    flown_before: date = date(2024, 3, 18),
    next_season: date = date(2024, 4, 8),
    load: str = "inbox",
) -> DataFrame:
    """Close one season and open the next: withdraw, archive and continue loading, without reusing any key."""
    return seasons.close_season(
        Store(spark, data_dir, store_dir), flown_before, next_season, load
    )


def file_store_by_date(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of flights, bookings and passengers by date, run all searches on it, and return daily counts."""
    store = Store(spark, data_dir, store_dir)
    snapshot = filing.write_date_snapshot(store)
    results = filing.search_snapshot(
        snapshot, store.seat_requests, store.aircraft_seats
    )
    output_dir = snapshot.folder / "answers"
    output_dir.publish(results)
    return filing.compute_daily_counts(snapshot, output_dir.read(results.schema))


def refile_changed_days(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load: str = "inbox",
) -> DataFrame:
    """Load the pending round trips and flights, and rewrite only the snapshot's changed date partitions.

    Rows written by other jobs since the last snapshot are included too. If no snapshot exists, one is created first.
    """
    store = Store(spark, data_dir, store_dir)
    for job in (BOOK_ROUND_TRIPS, ADMIT_FLIGHTS):
        job.resume(store)
    filing.get_or_create_snapshot(store)
    BOOK_ROUND_TRIPS.run(store, store.booking_requests, load)
    ADMIT_FLIGHTS.run(store, store.flight_inserts, load)
    return filing.report_rewritten_partitions(filing.refresh_snapshot(store))


def find_filed_seat_pairs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Run seat searches against the latest snapshot, or only its ``day`` partition, without shuffling passengers."""
    store = Store(spark, data_dir, store_dir)
    return filing.search_snapshot(
        filing.get_or_create_snapshot(store),
        store.seat_requests,
        store.aircraft_seats,
        day,
    )


def discover_keys(
    spark: SparkSession, source: Source, tolerance: float = unique_sets.TOLERANCE
) -> DataFrame:
    """Infer each stored table's minimal unique or nearly unique column combinations from the data alone."""
    return discovery.discover_keys(open_tables(spark, source), tolerance)


def discover_references(
    spark: SparkSession, source: Source, tolerance: float = inclusions.TOLERANCE
) -> DataFrame:
    """Infer foreign key candidates (exact or approximate inclusion dependencies) from the data alone."""
    return discovery.discover_references(open_tables(spark, source), tolerance)


def column_width_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check stored strings against their declared widths before migrating to a system that enforces them."""
    return audits.audit_column_widths(open_tables(spark, source))


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values with no parent row, across all relationships between the stored tables."""
    return audits.audit_orphan_references(open_tables(spark, source))
