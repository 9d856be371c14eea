"""Test the persisted output of write jobs, including failure recovery and idempotency."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tarmac.operators.verdicts import RejectedRowError
from tarmac.plans.bookings import queries as bookings
from tarmac.plans.bookings.round_trips import BOOK_ROUND_TRIPS
from tarmac.plans.crews import queries as crews
from tarmac.plans.flights import queries as flights
from tarmac.plans.flights.admission import ADMIT_FLIGHTS
from tarmac.plans.seats.queries import export_passenger_lists, mirror_return_seats
from tarmac.plans.upkeep.archiving import JOIN_KEYS, archive_flights
from tarmac.plans.upkeep.queries import run_all_jobs
from tarmac.plans.upkeep.retries import retry_quarantined_rows
from tarmac.session import concurrently
from tarmac.sources.folders import Folder
from tarmac.sources.schemas import STORED_TABLES
from tarmac.sources.scratch import materialize, create_scratch_folder, temporary_scratch
from tarmac.sources.store import Store
from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, collect_rows, select, write_tables


@pytest.fixture
def messy(folders):
    return folders["messy"]


@pytest.fixture
def store(spark, messy, tmp_path):
    return Store(spark, messy, str(tmp_path / "store"))


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_append_resolves_columns_by_name_casts_types_and_is_idempotent(spark, store):
    store.create_table("flights")
    assert (
        store.flights.dtypes == list(STORED_TABLES["flights"].columns.items())
        and store.flights.isEmpty()
    )
    with pytest.raises(FileExistsError):
        store.create_table("flights")
    df = spark.sql(
        "SELECT ' 8:00' flight_time, 'p' aircraft_id, NULL flight_number, '2016-08-16' flight_date, 7 flight_code"
    )
    for label in ("first", "first", "second"):
        store.append_rows("flights", df, label)
    assert (
        collect_rows(store.flights) == [(7, date(2016, 8, 16), None, "p", " 8:00")] * 2
    )


@pytest.mark.parametrize(
    "query",
    [
        flights.admit_flights,
        flights.finalize_flights,
        bookings.book_round_trips,
        crews.load_employees,
        crews.assign_crews,
    ],
)
def test_strict_loads_fail_on_the_first_rejection_before_any_write(
    spark, messy, store, query
):
    first_rejected, *_ = select(
        messy, f"FROM {query.__name__} WHERE reason IS NOT NULL ORDER BY 1"
    )
    with pytest.raises(RejectedRowError) as exc_info:
        query(spark, messy, store.root.path, strict=True)
    assert (exc_info.value.row[0], exc_info.value.row.reason) == (
        first_rejected[0],
        first_rejected.reason,
    )
    assert not store.root.exists()


def test_interrupted_booking_load_is_invisible_and_blocks_other_loads_until_resumed(
    spark, messy, store
):
    initial_counts = (store.bookings.count(), store.passengers.count())
    validated_df = BOOK_ROUND_TRIPS.begin(store, store.booking_requests, "stopped")
    BOOK_ROUND_TRIPS.write(store, validated_df, "stopped", "bookings")

    restarted = Store(spark, messy, store.root.path)
    assert (restarted.bookings.count(), restarted.passengers.count()) == initial_counts
    with pytest.raises(RuntimeError, match="Unfinished"):
        ADMIT_FLIGHTS.run(restarted, restarted.flight_inserts, "other")

    BOOK_ROUND_TRIPS.resume(restarted)
    inserted_sql = f"SELECT {', '.join(STORED_TABLES['passengers'].columns)} FROM round_trip_passenger_rows"
    assert_same_rows(
        collect_rows(restarted.passengers),
        select(messy, f"FROM passengers UNION ALL {inserted_sql}"),
    )
    assert restarted.bookings.count() == initial_counts[0] + len(
        select(messy, "FROM book_round_trips_stream")
    )


def test_run_all_jobs_reads_upstream_writes_and_resumes_after_interruption(
    spark, messy, store, tmp_path
):
    flights.admit_flights(spark, messy, store.root.path)
    report = collect_rows(run_all_jobs(spark, messy, store.root.path))

    tables = generate_messy_tables(seed=1)
    expected = []
    for job, output_tables in (
        ("admit_flights", ["flights"]),
        ("load_employees", ["employees"]),
        ("assign_crews", ["flight_crews"]),
        ("book_round_trips", ["bookings", "passengers"]),
        ("find_seat_pairs", []),
    ):
        search_outcome = "IF(flight_code IS NULL, 'unknown_flight', IF(first_seat IS NULL, 'no_pair', 'pair_found'))"
        outcome = "coalesce(reason, 'accepted')" if output_tables else search_outcome
        input_dir = write_tables(tmp_path / job, **tables)
        expected += select(
            input_dir, f"SELECT '{job}', {outcome}, count(*) FROM {job} GROUP BY 2"
        )
        tables |= {table: collect_rows(store.read(table)) for table in output_tables}
    assert_same_rows(report, expected)

    files_before_rerun = list_parquet_files(store.root.path)
    assert_same_rows(
        collect_rows(run_all_jobs(spark, messy, store.root.path)), expected
    )
    assert list_parquet_files(store.root.path) == files_before_rerun


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (flights.admit_flight_statements, "flights"),
        (crews.assign_crew_statements, "flight_crews"),
        (crews.assign_crews_without_overlap, "flight_crews"),
        (crews.fill_crew_vacancies, "flight_crews"),
    ],
)
def test_each_input_row_is_stored_with_unique_key_or_quarantined(
    spark, messy, store, query, table
):
    query(spark, messy, store.root.path)
    old = select(messy, f"FROM {table}")
    new = collect_rows(store.read(table))
    assert set(old) < set(new)
    assert len({row[0] for row in new} - {None}) == len(new)
    assert (
        len(new) - len(old) + store.quarantine(query.__name__).count()
        == store.journal(query.__name__).count()
    )


def test_completed_load_is_not_reapplied_after_table_overwrite(spark, messy, store):
    flights.admit_flights(spark, messy, store.root.path)
    loaded_rows = collect_rows(store.flights)
    store.replace_rows("flights", store.flights)
    flights.admit_flights(spark, messy, store.root.path)
    assert_same_rows(collect_rows(store.flights), loaded_rows)


@pytest.mark.parametrize("load", ["", "_hidden", "a/b", "*"])
def test_rejects_load_names_that_readers_cannot_discover(spark, messy, load):
    with pytest.raises(ValueError, match="load name"):
        flights.admit_flights(spark, messy, load=load)


def test_refiled_flight_upsert_is_idempotent(spark, messy, store):
    expected = select(
        messy, "SELECT * EXCLUDE (merge_action) FROM upsert_refiled_flights"
    )
    for _ in range(2):
        flights.upsert_refiled_flights(spark, messy, store.root.path)
        assert_same_rows(collect_rows(store.flights), expected)


def test_return_passenger_backfill_is_idempotent(spark, messy, store):
    bookings.backfill_return_passengers(spark, messy, store.root.path)
    assert bookings.backfill_return_passengers(spark, messy, store.root.path).isEmpty()
    expected = select(
        messy, "FROM passengers UNION ALL FROM backfill_return_passengers"
    )
    assert_same_rows(collect_rows(store.passengers), expected)


def test_booking_merge_removes_duplicates_without_orphaning_passengers(
    spark, messy, store
):
    groups = collect_rows(
        bookings.merge_duplicate_bookings(spark, messy, store.root.path)
    )
    assert bookings.merge_duplicate_bookings(spark, messy, store.root.path).isEmpty()

    removed_keys = {
        row[0]
        for row in set(select(messy, "FROM bookings"))
        - set(collect_rows(store.bookings))
    }
    assert len(removed_keys) == sum(group.removed_bookings for group in groups)
    retained_keys = {group.kept_booking for group in groups}
    passengers = collect_rows(store.passengers)
    assert sum(row.booking_number in retained_keys for row in passengers) == sum(
        group.rows_after for group in groups
    )
    unchanged = [
        row
        for row in select(messy, "FROM passengers")
        if row.booking_number not in retained_keys | removed_keys
    ]
    assert_same_rows(
        [row for row in passengers if row.booking_number not in retained_keys],
        unchanged,
    )


def test_reexporting_date_overwrites_only_its_partition(spark, messy, tmp_path):
    lists_dir = str(tmp_path / "lists")
    expected = collect_rows(export_passenger_lists(spark, messy, lists_dir))
    files = list_parquet_files(lists_dir)
    assert_same_rows(
        collect_rows(
            export_passenger_lists(spark, messy, lists_dir, day=date(2024, 3, 10))
        ),
        expected,
    )
    assert {file.parent.name for file in files ^ list_parquet_files(lists_dir)} == {
        "flight_date=2024-03-10"
    }


@pytest.mark.parametrize(
    ("day", "dates_left"), [(date(2024, 3, 1), []), (None, [date(2024, 3, 2)])]
)
def test_export_removes_stale_partition_for_empty_date(
    spark, tmp_path, day, dates_left
):
    def write_input_tables(flight_date):
        tables = {
            "bookings": [(1, 1, None, None, None)],
            "passengers": [(None, None, 1, 1, 1)],
        }
        return write_tables(
            tmp_path / str(flight_date),
            flights=[(1, flight_date, None, None, None)],
            **tables,
        )

    export_passenger_lists(
        spark, write_input_tables(date(2024, 3, 1)), str(tmp_path / "lists")
    )
    exported_df = export_passenger_lists(
        spark, write_input_tables(date(2024, 3, 2)), str(tmp_path / "lists"), day
    )
    assert [row.flight_date for row in collect_rows(exported_df)] == dates_left


def test_incremental_load_stores_each_row_once(spark, tmp_path):
    inserts = [
        (row_id, 1, datetime(2024, 1, 1), "2024-03-01", f"N{row_id}", None, None)
        for row_id in (1, 2)
    ]
    store_dir = str(tmp_path / "store")
    updated_dir = write_tables(tmp_path / "grown", flight_inserts=inserts)
    flights.admit_flights(
        spark, write_tables(tmp_path / "first", flight_inserts=inserts[:1]), store_dir
    )
    with pytest.raises(FileExistsError, match="new load name"):
        flights.admit_flights(spark, updated_dir, store_dir)
    assert [
        row.row_id
        for row in collect_rows(
            flights.admit_flights(spark, updated_dir, store_dir, load="later")
        )
    ] == [2]
    stored_df = Store(spark, updated_dir, store_dir).flights.select(
        "flight_code", "flight_number"
    )
    assert_same_rows(collect_rows(stored_df), [(1, "N1"), (2, "N2")])


def test_retry_removes_accepted_rows_from_quarantine_and_is_idempotent(spark, tmp_path):
    inserts = [
        (row_id, 1, "flight_crews", 1, *[None] * 5, code)
        for row_id, code in enumerate([7, 7, 8, None])
    ]
    folder = write_tables(
        tmp_path / "in", staff_inserts=inserts, employees=[(1, "", "", 1, None)]
    )
    store = Store(spark, folder, str(tmp_path / "store"))
    crews.assign_crews(spark, folder, store.root.path)
    store.append_rows(
        "flights",
        spark.createDataFrame(
            [(7, None, None, None, None)], STORED_TABLES["flights"].ddl
        ),
        "late",
    )
    for _ in range(2):
        retry_quarantined_rows(store)
        assert collect_rows(store.flight_crews) == [(1, 7, 1)]
        quarantined_df = store.quarantine("assign_crews").select("row_id", "reason")
        assert_same_rows(
            collect_rows(quarantined_df),
            [(1, "unique"), (2, "foreign_key"), (3, "not_null")],
        )


def test_archive_recovers_from_mid_table_failure_without_data_loss_or_duplicates(
    messy, store, monkeypatch
):
    def failing_move_to(folder, target, original_move=Folder.move_to):
        if "/archive/flight_crews/" in target.path:
            raise OSError("the disk is gone")
        original_move(folder, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patch.setattr(Folder, "move_to", failing_move_to)
        archive_flights(store, date(2024, 3, 10))
    archive_flights(store, date(2024, 3, 10))
    for table in JOIN_KEYS:
        archived = collect_rows(store.archive(table))
        assert {row.month for row in archived} == {"2024-02", "2024-03"}
        assert_same_rows(
            [*collect_rows(store.read(table)), *(row[:-1] for row in archived)],
            select(messy, f"FROM {table}"),
        )


def test_seat_mirroring_updates_only_reassigned_seats_and_is_idempotent(
    spark, messy, store
):
    expected_sql = """SELECT passengers.* REPLACE (coalesce(new_seat_id, seat_id) AS seat_id)
               FROM passengers
               LEFT JOIN mirror_return_seats ON booking_number = return_booking AND seat_id = old_seat_id"""
    for _ in range(2):
        mirror_return_seats(spark, messy, store.root.path)
        assert_same_rows(collect_rows(store.passengers), select(messy, expected_sql))


def test_rebooking_reassigns_or_quarantines_all_displaced_passengers_after_failure(
    spark, messy, store, monkeypatch
):
    def failing_replace_rows(self, table, rows, original_replace=Store.replace_rows):
        if table == "bookings":
            raise OSError("the disk is gone")
        original_replace(self, table, rows)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patch.setattr(Store, "replace_rows", failing_replace_rows)
        bookings.rebook_withdrawn_flights(spark, messy, store.root.path)
    plan = {
        row[0]: row
        for row in collect_rows(
            bookings.rebook_withdrawn_flights(spark, messy, store.root.path)
        )
    }

    retained_filter = "flight_code NOT IN (SELECT flight_code FROM flight_weekday_audit WHERE NOT on_schedule)"
    for table in ("flights", "flight_crews"):
        assert_same_rows(
            collect_rows(store.read(table)),
            select(messy, f"FROM {table} WHERE {retained_filter}"),
        )
    rebooked = {
        number: row for number, row in plan.items() if row.new_flight_code is not None
    }
    expected = [
        (
            row._replace(flight_code=rebooked[row[0]].new_flight_code)
            if row[0] in rebooked
            else row
        )
        for row in select(messy, "FROM bookings")
    ]
    stranded = collect_rows(store.quarantine("stranded_bookings").drop("reason"))
    assert {row.booking_number for row in stranded} == plan.keys() - rebooked.keys()
    assert_same_rows(collect_rows(store.bookings) + stranded, expected)

    passengers = collect_rows(store.passengers)
    assert len(passengers) + store.quarantine("stranded_passengers").count() == len(
        select(messy, "FROM passengers")
    )
    for number, party in rebooked.items():
        seats = sorted(
            row.seat_id for row in set(passengers) if row.booking_number == number
        )
        assert ",".join(map(str, seats)) == party.new_seats


def test_scratch_tables_use_checkpoint_dir_and_only_temporary_ones_are_removed(spark):
    retained_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        (temporary_df,) = concurrently(spark, lambda: materialize(retained_df))
        files = [Path(urlparse(file).path) for file in temporary_df.inputFiles()]
        assert files and all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
