"""Tests for booking confirmed holds: parity with a replay and reference SQL, load recovery and streaming input."""

from datetime import date, datetime, timedelta
from shutil import copy

import pytest

from tarmac.plans.bookings.held_pairs import (
    BOOK_HELD_PAIRS,
    book_held_pairs,
    get_confirming_requests,
)
from tarmac.sources.store import Store
from tarmac.streaming.queries import book_confirmed_holds
from tests.support import assert_same_rows, collect_rows, select, write_tables
from tests.test_holds import simulate_hold_outcomes

DAY = date(2024, 3, 10)
OUTCOMES_SCHEMA = "request_id bigint, first_seat bigint, second_seat bigint, outcome string, confirmed_by bigint"
AIRLINE_TABLES = {
    "flight_schedules": [("OUT", "AAA", "BBB", 60), ("BACK", "BBB", "AAA", 600)],
    "flights": [(1, DAY, "OUT", "small", "1:00"), (2, DAY, "BACK", "small", "1:00")],
    "aircraft_seats": [(seat, "small", 1, "m") for seat in range(31, 35)],
}


def at(minute: int) -> datetime:
    return datetime(2024, 3, 1) + timedelta(minutes=minute)


def trip(request_id: int, manifest: str | None, return_code: int = 2) -> tuple:
    # All payer and traveller data is synthetic.
    return request_id, 1, at(request_id), return_code, "Bank", "Payer", manifest


def read_stored_seats(store: Store) -> list:
    return collect_rows(
        store.passengers.select("booking_number", "person_name", "seat_id")
    )


@pytest.mark.runs("book_confirmed_holds")
def test_results_match_booking_only_the_confirming_requests(
    result, folder, dataset, tmp_path
):
    holds = {
        request_id: hold
        for *hold, outcome, request_id in simulate_hold_outcomes(folder)
        if outcome == "confirmed"
    }
    tables = {
        table: select(folder, f"FROM {table}")
        for table in ("flight_schedules", "flights", "bookings")
    }
    confirming_requests = [
        row
        for row in select(folder, "FROM booking_requests")
        if row.request_id in holds
    ]
    booking_results = select(
        write_tables(tmp_path, booking_requests=confirming_requests, **tables),
        "FROM book_round_trips",
    )
    expected = [
        (request_id, *holds[request_id], *outcome, min(row_count // 2, 2), row_count)
        for request_id, *outcome, row_count in booking_results
    ]
    assert_same_rows(result, expected)

    sold_seats = [
        (row.flight_code, row.first_seat + offset)
        for row in result
        for offset in range(row.seats_sold)
    ]
    assert len(set(sold_seats)) == len(sold_seats) and set(sold_seats).isdisjoint(
        select(folder, "FROM occupied_seats")
    )
    assert sold_seats or dataset != "sample"


def test_interrupted_load_resumes_idempotently_for_all_party_sizes(
    spread_spark, tmp_path
):
    requests = [
        trip(1, " |a,1,5,1||b,2,6,1|c,3,7,1"),
        trip(2, "d,4,8,1"),
        trip(3, "e,5,8,1|f,6,9,1"),
        trip(4, None),
        trip(5, "g,7,8,1", return_code=1),
        trip(6, "h,8,8,1"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        **AIRLINE_TABLES,
        bookings=[(9, 2, None, None, None), (10, 1, None, None, None)],
        passengers=[
            ("x", None, 31, 1, 9),
            ("y", None, 34, 1, 10),
            ("z", None, 36, 1, 10),
        ],
        booking_requests=requests + requests[:1],
    )
    holds = [
        (
            100 + request_id,
            29 + 2 * request_id,
            30 + 2 * request_id,
            "confirmed",
            request_id,
        )
        for request_id in range(1, 6)
    ]
    outcomes_df = spread_spark.createDataFrame(
        [*holds, (106, 41, 42, "expired", None)], OUTCOMES_SCHEMA
    ).coalesce(1)

    interrupted_store = Store(spread_spark, data_dir, f"{tmp_path}/store")
    initial_seats = read_stored_seats(interrupted_store)
    validated_df = BOOK_HELD_PAIRS.begin(
        interrupted_store,
        get_confirming_requests(outcomes_df, interrupted_store.booking_requests),
        "first-5",
    )
    BOOK_HELD_PAIRS.write(interrupted_store, validated_df, "first-5", "passengers")
    assert_same_rows(read_stored_seats(interrupted_store), initial_seats)

    store = Store(spread_spark, data_dir, interrupted_store.root.path)
    for _ in range(2):
        report = collect_rows(
            book_held_pairs(store, outcomes_df, store.booking_requests)
        )
        booking_results = {
            row.request_id: (row.reason or row.outbound_booking, row.seats_sold)
            for row in report
        }
        assert booking_results == {
            1: (11, 2),
            2: (13, 1),
            3: ("seat_taken", 0),
            4: (15, 0),
            5: ("route_mismatch", 0),
        }
    outbound_seats = [(11, "a", 31), (11, "b", 32), (11, "c", None), (13, "d", 33)]
    return_seats = [(number + 1, name, None) for number, name, _ in outbound_seats]
    assert_same_rows(
        read_stored_seats(store), initial_seats + outbound_seats + return_seats
    )
    assert (
        len(report) == 5
        and store.bookings.count() == 8
        and store.quarantine(BOOK_HELD_PAIRS.name).count() == 2
    )


def test_live_stream_books_holds_once_finalized(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **AIRLINE_TABLES)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def ingest_batch(minute: int, *requests: tuple) -> list:
        search = minute, "OUT", DAY, 0, at(minute)
        batch_dir = write_tables(
            tmp_path / f"parcel{minute}",
            seat_requests=[search],
            booking_requests=requests,
        )
        for table in ("seat_requests", "booking_requests"):
            (tmp_path / "inbox" / table).mkdir(parents=True, exist_ok=True)
            copy(
                f"{batch_dir}/{table}.parquet",
                tmp_path / "inbox" / table / f"{minute}.parquet",
            )
        folders = f"{tmp_path}/store", f"{tmp_path}/inbox"
        report = book_confirmed_holds(
            session, data_dir, *folders, complete_until=at(minute + 50)
        )
        return sorted(
            (row.search_id, row.request_id, row.outbound_booking)
            for row in collect_rows(report)
        )

    first_request = trip(5, "a,1,34,1|b,2,33,1")
    second_request = trip(105, "c,3,31,1")
    assert ingest_batch(0, first_request) == [(0, 5, 1)]
    assert ingest_batch(100, first_request, second_request) == [
        (0, 5, 1),
        (100, 105, 3),
    ]
    assigned_seats = [
        row
        for row in read_stored_seats(Store(session, data_dir, f"{tmp_path}/store"))
        if row.seat_id
    ]
    assert_same_rows(assigned_seats, [(1, "a", 31), (1, "b", 32), (3, "c", 33)])


def test_books_holds_for_many_flights_with_few_state_keys(spread_spark, tmp_path):
    flight_dates = {code: DAY - timedelta(days=code) for code in range(3, 303)}
    data_dir = write_tables(
        tmp_path / "data",
        **AIRLINE_TABLES
        | {
            "flights": AIRLINE_TABLES["flights"]
            + [(*flight, "OUT", "small", "1:00") for flight in flight_dates.items()]
        },
        seat_requests=[
            (code, "OUT", day, 0, at(code)) for code, day in flight_dates.items()
        ],
        booking_requests=[
            (code, code, *trip(code, "a,1,5,1")[2:]) for code in flight_dates
        ],
    )
    report = collect_rows(
        book_confirmed_holds(spread_spark, data_dir, f"{tmp_path}/store")
    )
    assert sorted(row[:6] for row in report) == [
        (code, code, code, 31, 32, None) for code in flight_dates
    ]
    state_df = spread_spark.read.format("statestore").load(
        f"{tmp_path}/store/streams/seat_holds/progress"
    )
    assert 0 < state_df.count() < len(flight_dates) / 4


def test_replay_runs_no_extra_micro_batches_after_last_input(spread_spark, tmp_path):
    searches = [(minute, "OUT", DAY, 0, at(minute)) for minute in (0, 100, 200)]
    requests = [trip(minute, "a,1,5,1") for minute in (5, 140, 205)]
    data_dir = write_tables(
        tmp_path / "data",
        **AIRLINE_TABLES,
        seat_requests=searches,
        booking_requests=requests,
    )
    report = collect_rows(
        book_confirmed_holds(spread_spark, data_dir, f"{tmp_path}/store")
    )
    assert sorted(row[:6] for row in report) == [
        (5, 0, 1, 31, 32, None),
        (205, 200, 1, 33, 34, None),
    ]
    # Each of the three input batches triggers one micro-batch for its rows and one for the watermark advance.
    assert (
        len(
            list((tmp_path / "store/streams/seat_holds/progress/commits").glob("[0-9]"))
        )
        <= 6
    )
