"""Tests for the layout partitioned by flight date: contents, partition pruning and shuffle avoidance."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tarmac.plans.upkeep import filing
from tarmac.plans.upkeep.filing import search_snapshot, refresh_snapshot
from tarmac.sources import day_files
from tarmac.sources.day_files import (
    ROWS_PER_BUCKET,
    PARTITION_COLUMNS,
    DayFiles,
    compute_bucket_count,
)
from tarmac.sources.folders import Folder
from tarmac.sources.schemas import STORED_TABLES
from tarmac.sources.store import Store
from tarmac.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    select,
    count_shuffled_rows,
    write_tables,
)

DAY = date(2024, 3, 10)
NULL_DATE_PARTITION = "flight_date=__HIVE_DEFAULT_PARTITION__"


@pytest.fixture
def tables(spread_spark, folders):
    return Tables(spread_spark, folders["messy"])


def test_passenger_booking_join_reads_one_partition_without_shuffle(tables, tmp_path):
    snapshot = DayFiles.write(Folder(tables.spark, tmp_path), tables, bucket_rows=150)
    with snapshot.seats_held(DAY) as held_seats_df:
        assert held_seats_df.collect() and snapshot.buckets == 4
        plan = held_seats_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert set(re.findall(r"Bucketed: (\w+)", plan)) == {"true"}
    assert set(re.findall(r"FileIndex\((\d+) paths\)", plan)) == {"1"}


def test_single_day_search_handles_skewed_bookings_and_prunes_other_partitions(
    tables, tmp_path
):
    root = Folder(tables.spark, tmp_path / "it's filed")
    for _ in range(2):
        DayFiles.write(root, tables, crowd_rows=3)
    snapshot = DayFiles.latest(root)
    assert snapshot.folder.path.endswith("000002-2")
    for table in PARTITION_COLUMNS:
        snapshot_df = snapshot.read(table).select(*STORED_TABLES[table].columns)
        assert_same_rows(
            collect_rows(snapshot_df), select(tables.data_dir, f"FROM {table}")
        )
    assert {"crowded=true", "crowded=false"} == set(
        (snapshot.folder / f"passengers/flight_date={DAY}").names()
    )

    for file in Path(snapshot.folder.path).rglob("*.parquet"):
        if f"flight_date={DAY}" not in file.parts:
            file.write_bytes(b"corrupted for the test")
    results = collect_rows(
        search_snapshot(snapshot, tables.seat_requests, tables.aircraft_seats, DAY)
    )
    assert any(row.first_seat for row in results)
    assert_same_rows(
        results,
        select(
            tables.data_dir, f"FROM find_filed_seat_pairs WHERE flight_date = '{DAY}'"
        ),
    )


def write_small_tables(folder, flights=(), bookings=(), passengers=()) -> str:
    """Write minimal tables: flights (code, day in March), bookings (number, flight) and passengers (seat, booking)."""
    return write_tables(
        folder,
        flights=[
            (code, day and date(2024, 3, day), "N1", "A", "1:00")
            for code, day in flights
        ],
        bookings=[(number, code, None, None, None) for number, code in bookings],
        passengers=[(None, None, seat, None, number) for seat, number in passengers],
    )


@pytest.fixture
def store(spread_spark, tmp_path):
    """Return a store with three flight dates, an orphan booking (flight 9) and an orphan passenger (booking 77)."""
    flights = [(1, 1), (2, 2), (3, 3), (4, None)]
    bookings = [(10, 1), (20, 2), (30, 3), (90, 9)]
    passengers = [(1, 10), (2, 20), (2, 20), (3, 30), (4, 90), (5, 77), (6, None)]
    data_dir = write_small_tables(tmp_path / "data", flights, bookings, passengers)
    return Store(spread_spark, data_dir, f"{tmp_path}/it's stored")


def load(store: Store, folder: Path, **rows_by_table) -> None:
    batch = Tables(store.spark, write_small_tables(folder, **rows_by_table))
    for table in rows_by_table:
        store.append_rows(table, batch.read(table), folder.name)


def read_seat_days(snapshot: DayFiles) -> list[tuple]:
    return sorted(
        map(
            tuple,
            collect_rows(
                snapshot.read("passengers").selectExpr(
                    "seat_id", "day(flight_date) AS day"
                )
            ),
        )
    )


def test_incremental_refresh_rewrites_only_affected_partitions_and_matches_full_rebuild(
    store, tmp_path
):
    first = refresh_snapshot(store)
    load(store, tmp_path / "one", bookings=[(21, 2)], passengers=[(7, 21), (8, 10)])
    second = refresh_snapshot(store)
    assert second.own_days() == {"flight_date=2024-03-01", "flight_date=2024-03-02"}

    load(store, tmp_path / "two", flights=[(9, 5)])
    load(store, tmp_path / "three", bookings=[(77, 2)])
    third = refresh_snapshot(store)
    assert third.own_days() == {
        "flight_date=2024-03-02",
        "flight_date=2024-03-05",
        NULL_DATE_PARTITION,
    }
    assert third.contents.borrowed == {
        "000001-2": {"flight_date=2024-03-03"},
        "000002-2": {"flight_date=2024-03-01"},
    }
    assert third.contents.passenger_rows == 9
    assert refresh_snapshot(store).folder.name == third.folder.name
    assert read_seat_days(first) == [
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
        (4, None),
        (5, None),
        (6, None),
    ]

    rebuilt = DayFiles.write(Folder(store.spark, tmp_path / "whole"), store)
    for table in PARTITION_COLUMNS:
        assert_same_rows(
            collect_rows(third.read(table)), collect_rows(rebuilt.read(table))
        )
    with third.seats_held() as held_seats_df:
        assert sorted(held_seats_df.collect()) == [
            (1, 1),
            (1, 8),
            (2, 2),
            (2, 2),
            (2, 5),
            (2, 7),
            (3, 3),
            (9, 4),
        ]
        assert (
            "Exchange"
            not in held_seats_df._jdf.queryExecution().executedPlan().toString()
        )
    assert read_seat_days(third) == read_seat_days(rebuilt)


def test_incremental_refresh_skips_processed_loads_and_unaffected_passenger_partitions(
    store, tmp_path
):
    first = refresh_snapshot(store)
    load(store, tmp_path / "one", passengers=[(8, 10)])
    unaffected_partitions = [
        f"{first.folder.path}/passengers/flight_date=2024-03-0{day}" for day in (2, 3)
    ]
    for folder in (
        *unaffected_partitions,
        f"{store.root.path}/tables/passengers/000001/copy",
    ):
        assert (files := list(Path(folder).rglob("*.parquet")))
        for file in files:
            file.write_bytes(b"corrupted for the test")
    with refresh_snapshot(store).seats_held(date(2024, 3, 1)) as held_seats_df:
        assert sorted(held_seats_df.collect()) == [(1, 1), (1, 8)]


def test_snapshot_flags_newly_skewed_bookings_and_drops_deleted_rows(store, tmp_path):
    delta = Tables(
        store.spark, write_small_tables(tmp_path / "added", passengers=[(9, 20)])
    )
    after_append = refresh_snapshot(store).add(
        {table: delta.read(table) for table in PARTITION_COLUMNS}, crowd_rows=2
    )
    assert (after_append.folder / "passengers/flight_date=2024-03-02").names() == [
        "crowded=true"
    ]

    refresh_snapshot(store)
    store.replace_rows("passengers", store.passengers.where("seat_id < 2"))
    after_delete = refresh_snapshot(store)
    assert not after_delete.contents.borrowed and read_seat_days(after_delete) == [
        (1, 1)
    ]


def test_snapshot_is_rebuilt_when_bucket_capacity_is_exceeded(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        DayFiles,
        "contents",
        replace(refresh_snapshot(store).contents, passenger_rows=3 * ROWS_PER_BUCKET),
    )
    load(store, tmp_path / "one", passengers=[(8, 10)])
    assert len(refresh_snapshot(store).own_days()) == 4


@pytest.mark.parametrize("passenger_rows", [40_000_000, 250_000_000, 10**10])
def test_buckets_are_small_enough_to_sort_in_memory(spark, passenger_rows):
    assert (
        100 * passenger_rows / compute_bucket_count(spark, passenger_rows) < 256 << 20
    )


def test_full_scan_parallelism_scales_with_passenger_count(
    store, tmp_path, monkeypatch
):
    df_class = type(store.passengers)
    original_count = type(store.passengers).count
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "count",
            lambda df: (
                20_000_000 if df.sparkSession is store.spark else original_count(df)
            ),
        )
        snapshot = DayFiles.write(Folder(store.spark, tmp_path / "filed"), store)
    with snapshot.seats_held() as held_seats_df:
        assert sorted(held_seats_df.collect()) == [(1, 1), (2, 2), (2, 2), (3, 3)]
        assert held_seats_df.rdd.getNumPartitions() == 10


def test_passengers_are_shuffled_once_on_initial_write_and_not_on_refresh(
    store, tmp_path, monkeypatch
):
    store.spark.conf.set("spark.sql.adaptive.enabled", "false")
    base = Tables(
        store.spark,
        write_small_tables(
            tmp_path / "many", [(1, 1)], [(10, 1)], [(n, 10) for n in range(500)]
        ),
    )
    delta = Tables(
        store.spark, write_small_tables(tmp_path / "added", passengers=[(500, 10)])
    )
    write_metrics = []
    original_write = day_files._write_buckets

    def spy_write_buckets(df, folder, table, buckets):
        if table == "passengers" and df.sparkSession is store.spark:
            write_metrics.append((len(df.collect()), count_shuffled_rows(df) // 100))
        original_write(df, folder, table, buckets)

    monkeypatch.setattr(day_files, "_write_buckets", spy_write_buckets)
    DayFiles.write(Folder(store.spark, tmp_path / "filed"), base).add(
        {name: delta.read(name) for name in PARTITION_COLUMNS}
    )
    assert write_metrics == [(500, 5), (501, 0)]


def test_initial_snapshot_writes_one_file_per_partition_and_bucket(tables, tmp_path):
    snapshot = DayFiles.write(Folder(tables.spark, tmp_path), tables)
    assert (
        len((snapshot.folder / f"passengers/flight_date={DAY}/crowded=false").names())
        == snapshot.buckets
    )


def test_detects_skewed_bookings_without_counting_every_booking(
    spread_spark, tmp_path, monkeypatch
):
    spread_spark.conf.set("spark.sql.adaptive.enabled", "false")
    passengers = [
        (1, number)
        for number in [*range(20_000), *[7] * 200, *[8] * 199, *[None] * 300]
    ]
    tables = Tables(
        spread_spark, write_small_tables(tmp_path / "data", passengers=passengers)
    )
    shuffled_row_counts = []
    original_materialize = day_files.materialize_counted

    def spy_materialize(df):
        if df.sparkSession is spread_spark and df.collect():
            shuffled_row_counts.append(count_shuffled_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(day_files, "materialize_counted", spy_materialize)
    passengers_df = DayFiles.write(
        Folder(spread_spark, tmp_path / "filed"), tables, crowd_rows=200
    ).read("passengers")
    assert collect_rows(
        passengers_df.where("crowded").groupBy("booking_number").count()
    ) == [(7, 201)]
    assert (
        passengers_df.count() == len(passengers) and 0 < sum(shuffled_row_counts) < 1000
    )


def test_search_seat_map_has_one_partition_per_bucket(tables, tmp_path, monkeypatch):
    snapshot = DayFiles.write(Folder(tables.spark, tmp_path), tables, bucket_rows=100)
    partition_counts = []
    original_take_seats = filing.take_seats

    def spy_take_seats(seat_map_df, held_seats_df):
        occupancy_df = original_take_seats(seat_map_df, held_seats_df)
        if occupancy_df.sparkSession is tables.spark:
            partition_counts.append(occupancy_df.rdd.getNumPartitions())
        return occupancy_df

    monkeypatch.setattr(filing, "take_seats", spy_take_seats)
    results = collect_rows(
        search_snapshot(snapshot, tables.seat_requests, tables.aircraft_seats)
    )
    assert_same_rows(results, select(tables.data_dir, "FROM find_filed_seat_pairs"))
    assert partition_counts == [snapshot.buckets] and snapshot.buckets > int(
        tables.spark.conf.get("spark.sql.shuffle.partitions")
    )
