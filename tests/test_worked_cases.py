"""Test the core business rules against hand-computed results. All names and document numbers are synthetic."""

from datetime import date, datetime

import pytest

from tarmac.operators.verdicts import RejectedRowError
from tarmac.plans.bookings import queries as bookings
from tarmac.plans.crews import queries as crews
from tarmac.plans.flights import queries as flights
from tarmac.plans.seats import queries as seats
from tarmac.sources.store import Store
from tests.support import assert_same_rows, collect_rows, write_tables

DAY = date(2016, 8, 16)
NOON = datetime(2016, 8, 1, 12)


def test_books_valid_round_trips_and_quarantines_invalid_requests(spark, tmp_path):
    manifest = "Anna,P1,1,1|Jón,P2,2,1"
    cases = [
        (1, 2, "A", manifest, None, 4),
        (1, 2, "A", manifest, "duplicate_booking", 0),
        (1, 3, "B", manifest, "route_mismatch", 0),
        (1, 1, "C", manifest, "route_mismatch", 0),
        (1, 99, "D", manifest, "unknown_flight", 0),
        (1, None, "E", manifest, "unknown_flight", 0),
        (4, 4, "F", manifest, "duplicate_booking", 0),
        (1, 2, None, manifest, "missing_field", 0),
        (1, 2, "Stored", manifest, "duplicate_booking", 0),
        (1, 2, "G", "Anna, P1, +1 ,1|  ", None, 2),
        (1, 2, "H", None, None, 0),
        (1, 2, "I", "Anna,P1,1", "bad_manifest", 0),
        (1, 2, "J", f"{manifest}|Anna,P1,x,1", "bad_manifest", 0),
        (1, 2, "K", "Doe, Anna,P1,1,1", "bad_manifest", 0),
    ]
    routes = [
        ("N1", "AAA", "BBB", 0),
        ("N2", "BBB", "AAA", 0),
        ("N3", "AAA", "CCC", 0),
        ("N4", "AAA", "AAA", 0),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        flight_schedules=routes,
        flights=[(code, DAY, f"N{code}", None, None) for code in (1, 2, 3, 4)],
        bookings=[(10, 2, NOON, "Card", "Stored")],
        booking_requests=[
            (n, case[0], NOON, case[1], "Card", *case[2:4])
            for n, case in enumerate(cases)
        ],
    )
    results = sorted(
        collect_rows(
            bookings.book_round_trips(spark, input_dir, str(tmp_path / "store"))
        )
    )
    assert [(row.reason, row.passenger_rows) for row in results] == [
        case[4:] for case in cases
    ]

    store = Store(spark, input_dir, str(tmp_path / "store"))
    expected_bookings = [
        (10, 2, "Stored"),
        (11, 1, "A"),
        (12, 2, "A"),
        (13, 1, "G"),
        (14, 2, "G"),
        (15, 1, "H"),
        (16, 2, "H"),
    ]
    assert_same_rows(
        collect_rows(store.bookings),
        [
            (number, code, NOON, "Card", cardholder)
            for number, code, cardholder in expected_bookings
        ],
    )
    outbound_passengers = [
        ("Anna", "P1", 1, 1, 11),
        ("Jón", "P2", 2, 1, 11),
        ("Anna", " P1", 1, 1, 13),
    ]
    assert_same_rows(
        collect_rows(store.passengers),
        [(*row[:4], row[4] + leg) for row in outbound_passengers for leg in (0, 1)],
    )
    quarantined_df = store.quarantine("book_round_trips").select("manifest", "reason")
    assert_same_rows(
        collect_rows(quarantined_df), [case[3:5] for case in cases if case[4]]
    )


def test_rejects_flights_with_past_date_or_wrong_weekday(spark, tmp_path):
    cases = [
        ("TUE", "2016-08-16", None),
        (
            "TUE",
            "2016-08-17",
            "Cannot register flight with incorrect weekday 2016-08-17",
        ),
        ("TUE", "2016-07-26", "Cannot register flight with past date 2016-07-26"),
        ("TUE", "2016-07-27", "Cannot register flight with past date 2016-07-27"),
        ("SUN", "2016-08-21", None),
        ("TWICE", "2016-08-08", None),
        ("NEVER", "2016-08-18", None),
        ("TUE", None, None),
        ("NEVER", "2016-08-01", "Cannot register flight with past date 2016-08-01"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        schedule_weekdays=[("TUE", 2), ("SUN", 7), ("TWICE", 1), ("TWICE", 7)],
        flight_inserts=[
            (n, n, NOON, day, number, "PLANE", "8:00")
            for n, (number, day, _) in enumerate(cases)
        ],
    )
    results = sorted(
        collect_rows(flights.admit_flights(spark, input_dir, str(tmp_path / "store")))
    )
    assert [(row.sqlstate, row.message) for row in results] == [
        (error and "45000", error) for *_, error in cases
    ]

    valid_flights = [
        (day and date.fromisoformat(day), number, "PLANE", "8:00")
        for number, day, error in cases
        if not error
    ]
    stored_df = Store(spark, input_dir, str(tmp_path / "store")).flights
    assert_same_rows(
        collect_rows(stored_df),
        [(code, *flight) for code, flight in enumerate(valid_flights, 1)],
    )

    with pytest.raises(
        RejectedRowError,
        match="Cannot register flight with incorrect weekday 2016-08-17",
    ):
        flights.admit_flights(spark, input_dir, strict=True)


def test_finds_first_vacant_seat_pair_for_each_search_mode(spark, tmp_path):
    # Each case lists the vacant seats, then the expected first seat for mode 0, mode 1 and the disjoint pair search.
    cases = [
        ({1, 2}, 1, 1, 1),
        ({3, 4}, 3, None, 3),
        ({3, 4, 5}, 3, 4, 3),
        ({1, 3, 4}, 3, None, None),
        ({1, 5, 6, 8}, 5, 5, None),
        ({1, 4, 5, 6}, 4, 4, 5),
        ({6, 7}, None, None, None),
        ({5}, None, None, None),
        (set(), None, None, None),
    ]
    seat_ids = set(range(1, 13))
    input_dir = write_tables(
        tmp_path,
        aircraft_seats=[
            (seat, "PLANE", (seat + 5) // 6, "wmaamw"[(seat - 1) % 6])
            for seat in seat_ids
        ],
        flights=[(code, DAY, f"N{code}", "PLANE", None) for code in range(len(cases))],
        bookings=[(code, code, None, None, None) for code in range(len(cases))],
        passengers=[
            (None, None, seat, None, code)
            for code, case in enumerate(cases)
            for seat in seat_ids - case[0]
        ],
        seat_requests=[
            (2 * code + mode, f"N{code}", DAY, mode, NOON)
            for code in range(len(cases))
            for mode in (0, 1)
        ],
    )
    results = sorted(collect_rows(seats.find_seat_pairs(spark, input_dir)))
    assert [row.first_seat for row in results] == [
        seat for case in cases for seat in case[1:3]
    ]
    assert results[5][2:] == (4, "a", 5, "m")
    comparisons = sorted(collect_rows(seats.disjoint_pair_search(spark, input_dir)))
    assert [row.disjoint_first_seat for row in comparisons] == [
        case[3] for case in cases
    ]


def test_finds_seat_pairs_at_id_range_boundaries(spark, tmp_path):
    first_seat_ids = [-(2**63), -1, 31, 2**63 - 2]
    input_dir = write_tables(
        tmp_path,
        aircraft_seats=[
            (seat_id + offset, "PLANE", 1, "w")
            for seat_id in first_seat_ids
            for offset in (0, 1)
        ],
        flights=[(1, DAY, "N1", "PLANE", None)],
    )
    assert (
        sorted(
            row.first_seat
            for row in collect_rows(seats.adjacent_seat_pairs(spark, input_dir))
        )
        == first_seat_ids
    )
    assert {
        row[2:4]
        for row in collect_rows(seats.first_seat_pair_per_flight(spark, input_dir))
    } == {(4, first_seat_ids[0])}


def test_onboarding_loads_employees_and_assigns_crew(spark, tmp_path):
    positions = ["captain", "first officer", *["cabin crew"] * 10]
    hires = [
        (None, "ð" * 35, f"Þór {n}", 400_000, position)
        for n, position in enumerate(positions, 1)
    ]
    hires += [(None, "ð" * 36, "Long", 1, None), (None, "Unpaid", "Intern", None, None)]
    assignments = [
        *((73, employee_id) for employee_id in range(1, 13)),
        (73, 1),
        (999, 1),
        (73, 99),
        (None, 1),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        flights=[(73, DAY, "N1", "PLANE", None)],
        staff_inserts=[
            *(
                (row_id, 1, "employees", *hire, None, None)
                for row_id, hire in enumerate(hires)
            ),
            *(
                (row_id, 2, "flight_crews", employee_id, *[None] * 5, code)
                for row_id, (code, employee_id) in enumerate(assignments, 100)
            ),
        ],
    )
    crew = collect_rows(crews.onboard_staff(spark, input_dir, str(tmp_path / "store")))
    assert_same_rows(
        crew,
        [
            (n, 73, n, f"Þór {n}", position, True, True)
            for n, position in enumerate(positions, 1)
        ],
    )

    store = Store(spark, input_dir, str(tmp_path / "store"))
    quarantined_by_job = [
        sorted(collect_rows(store.quarantine(job)))
        for job in ("load_employees", "assign_crews")
    ]
    reasons = [row.reason for rows in quarantined_by_job for row in rows]
    assert reasons == [
        "too_long",
        "not_null",
        "unique",
        "foreign_key",
        "foreign_key",
        "not_null",
    ]
