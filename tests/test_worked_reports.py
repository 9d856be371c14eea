"""Test reports and plans against hand-computed results. All names and document numbers are synthetic."""

from datetime import date, datetime, timedelta

from tarmac.plans.crews import queries as crews
from tarmac.plans.crews.planning import swap_lines
from tarmac.plans.flights import queries as flights
from tarmac.plans.seats import queries as seats
from tarmac.streaming.demand import match_searches_to_requests
from tests.support import assert_same_rows, collect_rows, write_tables

DAY = date(2024, 3, 1)
NOON = datetime(2024, 2, 1, 12)
ROUND_TRIP_SCHEDULES = [("OUT", "AAA", "BBB", 0), ("BACK", "BBB", "AAA", 0)]


def make_timetable(*legs):
    """Build one-hour flights, numbered from 1, from (origin, destination, minutes since the start of DAY) tuples."""
    numbered_legs = list(enumerate(legs, 1))
    return {
        "flight_schedules": [
            (f"N{code}", *route, minute % 1440)
            for code, (*route, minute) in numbered_legs
        ],
        "flights": [
            (code, DAY + timedelta(minute // 1440), f"N{code}", None, "1:00")
            for code, (*_, minute) in numbered_legs
        ],
    }


def cabin(aircraft, first_seat_id, *row_layouts):
    seat_positions = [
        (row_number, placement)
        for row_number, layout in enumerate(row_layouts, 1)
        for placement in layout
    ]
    return [
        (first_seat_id + offset, aircraft, *position)
        for offset, position in enumerate(seat_positions)
    ]


def test_seating_offers_cover_all_party_sizes_and_exclude_rejected_requests(
    spark, tmp_path
):
    def make_request(
        request_id, party_size, passenger_record="Anna,P1,1,1", return_code=2
    ):
        return (
            request_id,
            1,
            NOON,
            return_code,
            "Card",
            f"Payer {request_id}",
            "|".join([passenger_record] * party_size),
        )

    input_dir = write_tables(
        tmp_path,
        flight_schedules=ROUND_TRIP_SCHEDULES,
        flights=[(1, DAY, "OUT", "jet", None), (2, DAY, "BACK", None, None)],
        aircraft_seats=cabin("jet", 1, "waaw", "w"),
        bookings=[(1, 1, None, None, None)],
        passengers=[(None, None, 1, None, 1)],
        booking_requests=[
            *(make_request(size, size) for size in range(6)),
            make_request(8, 2, "Anna"),
            make_request(9, 2, return_code=1),
        ],
    )
    offers = sorted(collect_rows(seats.seat_parties_together(spark, input_dir)))
    assert [row[3:] for row in offers if row.leg == 0] == [
        (0, "no_party", None, None),
        (1, "together", 2, 2),
        (2, "together", 3, 4),
        (3, "across_aisle", 2, 4),
        (4, "split", None, None),
        (5, "no_room", None, None),
    ]
    assert [row.seating for row in offers if row.leg == 1] == [
        "no_party",
        *["no_room"] * 5,
    ]


def test_return_seats_are_mirrored_before_assigning_fallback_seats(spark, tmp_path):
    seats_by_booking = {2: [2, 2, 3], 4: [1, 2, 4], 9: [11]}
    input_dir = write_tables(
        tmp_path,
        flight_schedules=ROUND_TRIP_SCHEDULES,
        flights=[(1, DAY, "OUT", "jet", None), (2, DAY, "BACK", "prop", None)],
        aircraft_seats=cabin("jet", 1, "ww", "mw") + cabin("prop", 11, "ww", "aw"),
        bookings=[(n, 2 - n % 2, NOON, "Card", "AABB"[n - 1]) for n in range(1, 5)]
        + [(9, 2, None, None, None)],
        passengers=[
            (None, None, seat, None, booking)
            for booking, seat_ids in seats_by_booking.items()
            for seat in seat_ids
        ],
    )
    assert sorted(collect_rows(seats.mirror_return_seats(spark, input_dir))) == [
        (2, 2, 2, 12, "matched", 12),
        (2, 3, 2, None, "other_seat", 13),
        (4, 1, 2, 11, "no_seat", None),
        (4, 2, 2, 12, "no_seat", None),
        (4, 4, 2, 14, "matched", 14),
    ]


def test_change_to_smaller_aircraft_displaces_passengers(spark, tmp_path):
    aircraft_assignments = [("OUT", "jet"), ("OUT", "prop"), ("BACK", "jet")]
    input_dir = write_tables(
        tmp_path,
        flights=[(1, DAY, "OUT", "jet", None), (2, DAY, "BACK", "jet", None)],
        aircraft_seats=cabin("jet", 1, "waaw") + cabin("prop", 11, "ww"),
        bookings=[(1, 1, None, None, None)],
        passengers=[(None, None, seat, None, 1) for seat in (1, 2, 2, 4, 11)],
        flight_inserts=[
            (row_id, 1, NOON, str(DAY), *assignment, None)
            for row_id, assignment in enumerate(aircraft_assignments)
        ],
    )
    assert collect_rows(seats.aircraft_change_impact(spark, input_dir)) == [
        (1, "jet", "prop", 4, 3, 2, 1)
    ]


def test_positioning_flight_requires_minimum_connection_time_at_both_ends(
    spark, tmp_path
):
    legs = [
        ("AAA", "BBB", 0),
        ("BBB", "CCC", 104),
        ("BBB", "CCC", 105),
        ("CCC", "AAA", 210),
        ("CCC", "AAA", 209),
    ]
    duties = [(1, 7), (4, 7), (1, 8), (5, 8), (1, 9), (3, 9)]
    input_dir = write_tables(
        tmp_path,
        **make_timetable(*legs),
        flight_crews=[(n, *duty) for n, duty in enumerate(duties)],
    )
    expected = [(7, 4, 1, "BBB", "CCC", 150, 3), (8, 5, 1, "BBB", "CCC", 149, None)]
    assert_same_rows(collect_rows(crews.crew_positioning(spark, input_dir)), expected)


def test_connections_depart_45_to_360_minutes_after_arrival(spark, tmp_path):
    onward_legs = [("BBB", "CCC", 60 + layover) for layover in (44, 45, 360, 361)]
    input_dir = write_tables(
        tmp_path, **make_timetable(("AAA", "BBB", 0), *onward_legs)
    )
    first_row = min(collect_rows(flights.flight_connections(spark, input_dir)))
    assert first_row == (1, 2, 1, 3)


def test_rolling_7_day_window_excludes_flight_exactly_168_hours_earlier(
    spark, tmp_path
):
    legs = [("AAA", "AAA", minute) for minute in (0, 168 * 60 - 1, 168 * 60)]
    input_dir = write_tables(
        tmp_path,
        **make_timetable(*legs),
        flight_crews=[(code, code, 7) for code in (1, 2, 3)],
    )
    roster = sorted(collect_rows(crews.crew_rosters(spark, input_dir)))
    assert [(row.rest_minutes, row.minutes_7_days) for row in roster] == [
        (None, 60),
        (10_019, 120),
        (-59, 120),
    ]


def test_matches_requests_0_to_30_minutes_after_search_inclusive(spark):
    microsecond = timedelta(microseconds=1)
    half_hour = timedelta(minutes=30)
    requests = [
        (n, 1, NOON + offset)
        for n, offset in enumerate(
            [-microsecond, timedelta(), half_hour, half_hour + microsecond]
        )
    ]
    matches_df = match_searches_to_requests(
        spark.createDataFrame(
            [(9, 1, NOON)],
            "request_id bigint, flight_code bigint, requested_at timestamp_ntz",
        ),
        spark.createDataFrame(
            requests,
            "request_id bigint, flight_code bigint, time_of_booking timestamp_ntz",
        ),
    )
    assert_same_rows(collect_rows(matches_df), [(9, 1, 1, 0), (9, 2, 1, 1800)])


def test_roster_repositions_one_of_two_crews_to_cover_all_flights(spark, tmp_path):
    outbound, inbound = ("AAA", "BBB"), ("BBB", "AAA")
    legs = [
        (*outbound, 0),
        (*outbound, 10),
        (*inbound, 1440),
        (*outbound, 2880),
        (*outbound, 2890),
    ]
    roles = ["captain", "first officer", *["cabin crew"] * 10] * 2
    employees = [
        (employee_id, "", "", 1, role) for employee_id, role in enumerate(roles)
    ]
    roster = collect_rows(
        crews.plan_crew_rosters(
            spark, write_tables(tmp_path, **make_timetable(*legs), employees=employees)
        )
    )
    assert all(row.employee_id is not None for row in roster)
    assert [row.flight_code for row in roster if row.duty == "positioning"] == [3] * 12


def test_reassigns_line_from_understaffed_crew_to_idle_full_crew(spark):
    assignments_df = spark.createDataFrame(
        [
            (1, 0, 1, 600, "BBB", "AAA", 900),
            (2, 1, 2, 60, "AAA", "BBB", 2000),
            (3, 1, 3, 60, "CCC", "AAA", 2000),
        ],
        "line int, period int, crew_number int, minutes int, origin string, destination string, rested int",
    )
    swapped_df = swap_lines(
        assignments_df, period=1, minute=1000, crews_by_role=[3, 3, 1]
    )
    assert_same_rows(
        collect_rows(swapped_df.select("line", "crew_number")), [(1, 1), (2, 1), (3, 3)]
    )
