"""Test that keys are not reused after their rows are withdrawn, stranded, released, merged or archived."""

from datetime import date, datetime

import pytest

from tarmac.plans.bookings.queries import (
    book_round_trips,
    merge_duplicate_bookings,
    rebook_withdrawn_flights,
)
from tarmac.plans.crews.queries import assign_crews, release_crew_overlaps
from tarmac.plans.upkeep.archiving import archive_flights
from tarmac.plans.upkeep.queries import close_season
from tarmac.sources.schemas import STORED_TABLES, TABLES
from tarmac.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_rows,
    select,
    count_shuffled_rows,
    write_tables,
)

PAYMENT_FIELDS = (datetime(2024, 1, 1), "Card", "Bo")
SHUTTLE_TABLES = {
    "flight_schedules": [
        ("OUT", "AAA", "BBB", 600),
        ("BACK", "BBB", "AAA", 630),
        ("ODD", "AAA", "CCC", 0),
    ],
    "employees": [(1, "Ása", "Þór", 1, "captain"), (2, "Bo", "Li", 1, "captain")],
    "booking_requests": [(1, 1, datetime(2024, 1, 2), 2, "Card", "Li", "Li,P1,1,1")],
}
ROUND_TRIP_FLIGHTS = [
    (1, date(2024, 3, 25), "OUT", "small", "1:00"),
    (2, date(2024, 3, 25), "BACK", "small", "2:00"),
]


def make_crew_insert(
    row_id: int, flight_crew_id: int | None, flight_code: int, employee_id: int
) -> tuple:
    return (
        row_id,
        row_id,
        "flight_crews",
        employee_id,
        None,
        None,
        None,
        None,
        flight_crew_id,
        flight_code,
    )


def test_withdrawn_stranded_and_archived_keys_are_not_reused(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        **SHUTTLE_TABLES,
        schedule_weekdays=[("ODD", 3)],
        flights=[
            *ROUND_TRIP_FLIGHTS,
            (8, date(2024, 2, 5), "OUT", "small", "1:00"),
            (9, date(2024, 3, 25), "ODD", "small", ""),
        ],
        bookings=[(50, 8, *PAYMENT_FIELDS), (60, 9, *PAYMENT_FIELDS)],
        flight_crews=[(20, 9, 1), (30, 8, 1)],
        staff_inserts=[
            make_crew_insert(*row)
            for row in [(1, 20, 1, 1), (2, 30, 1, 1), (3, None, 1, 1), (4, None, 8, 2)]
        ],
        flight_inserts=[
            (1, 1, datetime(2024, 4, 8), "2024-05-01", "OUT", "small", "1:00")
        ],
    )
    expected = [
        ("assign_crews", 1, "primary_key", None),
        ("assign_crews", 2, "primary_key", None),
        ("assign_crews", 3, None, 31),
        ("assign_crews", 4, "foreign_key", None),
        ("book_round_trips", 1, None, 61),
        ("admit_flights", 1, None, 10),
    ]
    assert_same_rows(
        collect_rows(close_season(spark, data_dir, str(tmp_path / "store"))), expected
    )
    store = Store(spark, data_dir, str(tmp_path / "store"))
    assert [row.flight_code for row in collect_rows(store.flights)] == [10]
    assert sorted(
        row.booking_number for row in collect_rows(store.archive("bookings"))
    ) == [50, 61, 62]
    assert sorted(
        row.flight_crew_id for row in collect_rows(store.with_retired("flight_crews"))
    ) == [20, 30, 31]


def test_released_and_merged_keys_are_not_reused_and_release_is_idempotent(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        **SHUTTLE_TABLES,
        flights=ROUND_TRIP_FLIGHTS,
        bookings=[(50, 1, *PAYMENT_FIELDS), (60, 1, *PAYMENT_FIELDS)],
        flight_crews=[(20, 2, 1), (30, 1, 1)],
        staff_inserts=[make_crew_insert(1, 30, 1, 2), make_crew_insert(2, None, 1, 2)],
    )
    store_args = spark, data_dir, str(tmp_path / "store")
    assert_same_rows(
        collect_rows(release_crew_overlaps(*store_args)),
        [(20, 2, 1, False, 120), (30, 1, 1, True, 120)],
    )
    assert collect_rows(release_crew_overlaps(*store_args)) == [(20, 2, 1, False, 120)]
    assert collect_rows(Store(*store_args).quarantine("release_crew_overlaps")) == [
        (30, 1, 1, "overlap")
    ]
    assert_same_rows(
        collect_rows(assign_crews(*store_args)),
        [(1, "primary_key", None), (2, None, 31)],
    )
    merge_duplicate_bookings(*store_args)
    assert [
        row.outbound_booking for row in collect_rows(book_round_trips(*store_args))
    ] == [61]


@pytest.mark.runs("close_season")
def test_close_season_matches_separate_loads_on_remaining_rows(
    result, runner, dataset, folder, tmp_path
):
    tables = {name: select(folder, f"FROM {name}") for name in TABLES}
    rebooked = runner.start("rebook_withdrawn_flights", dataset).result()
    new_codes = {row.booking_number: row.new_flight_code for row in rebooked}
    tables["bookings"] = [
        (number, new_codes.get(number, code), *payment)
        for number, code, *payment in tables["bookings"]
    ]
    removed = (
        "SELECT flight_code FROM flights JOIN flight_weekday_audit USING (flight_code)"
    )
    removed = {
        row.flight_code
        for row in select(
            folder, f"{removed} WHERE NOT on_schedule OR flight_date < '2024-03-18'"
        )
    }
    # Child rows of removed flights only reserve their keys, since no accepted row can reference those flights.
    remaining_dir = write_tables(
        tmp_path,
        **tables
        | {"flights": [row for row in tables["flights"] if row[0] not in removed]},
    )
    loads = [
        (remaining_dir, "assign_crews", "row_id", STORED_TABLES["flight_crews"].key),
        (remaining_dir, "book_round_trips", "request_id", "outbound_booking"),
        (folder, "admit_flights", "row_id", STORED_TABLES["flights"].key),
    ]
    expected = [
        select(source, f"SELECT '{job}', {key}, reason, {new_key} FROM {job}")
        for source, job, key, new_key in loads
    ]
    assert_same_rows(result, sum(expected, []))


def test_rebooking_shuffles_full_rows_only_for_displaced_passengers(
    spread_spark, tmp_path, monkeypatch
):
    spread_spark.conf.set("spark.sql.adaptive.enabled", "false")
    data_dir = write_tables(
        tmp_path / "data",
        **SHUTTLE_TABLES,
        schedule_weekdays=[("ODD", 3)],
        flights=[*ROUND_TRIP_FLIGHTS, (9, date(2024, 3, 25), "ODD", "small", "")],
        bookings=[(50, 1, *PAYMENT_FIELDS), (60, 9, *PAYMENT_FIELDS)],
        passengers=[
            (None, None, seat, None, 50 if seat else 60) for seat in range(2000)
        ],
    )
    write_metrics = []
    replace_rows = Store.replace_rows

    def replace_rows_spy(store, table, rows):
        if table == "passengers" and store.spark is spread_spark:
            write_metrics.append(
                (len(rows.collect()), count_shuffled_rows(rows) // 100)
            )
        replace_rows(store, table, rows)

    monkeypatch.setattr(Store, "replace_rows", replace_rows_spy)
    rebook_withdrawn_flights(spread_spark, data_dir)
    assert write_metrics == [(1999, 0)]


def test_single_passenger_among_many_past_bookings_is_archived_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        flights=ROUND_TRIP_FLIGHTS,
        bookings=[(number, 1, *PAYMENT_FIELDS) for number in range(5000)],
        passengers=[(None, None, 1, None, 4999)],
    )
    store = Store(spark, data_dir, str(tmp_path / "store"))
    for _ in range(2):
        archive_flights(store, date(2024, 4, 1), tables=["passengers"])
    assert collect_rows(store.archive("passengers")) == [
        (None, None, 1, None, 4999, "2024-03")
    ]
    assert store.passengers.isEmpty() and (
        store.root / "tables/passengers"
    ).names() == ["000001"]
