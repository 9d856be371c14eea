"""Check order-dependent and transitive results against row-by-row reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise, permutations
from statistics import mean, pstdev

import pytest

from tarmac.plans.bookings.round_trips import PURCHASE_KEY
from tarmac.sources.schemas import TABLES
from tests.support import assert_same_rows, select, write_tables

CREW_INSERTS_SQL = (
    "SELECT DISTINCT * FROM staff_inserts WHERE target_table = 'flight_crews'"
)


def column(folder, table, column_name):
    return {row[0] for row in select(folder, f"SELECT {column_name} FROM {table}")}


def overlap(left, right):
    return (
        left.departure_time < right.arrival_time
        and right.departure_time < left.arrival_time
    )


def get_rejection_reason(row, flight_codes, employee_ids):
    if row.flight_code is None or row.employee_id is None:
        return "not_null"
    return (
        None
        if row.flight_code in flight_codes and row.employee_id in employee_ids
        else "foreign_key"
    )


def read_stored_duties(folder):
    duties = defaultdict(set)
    for row in select(folder, "FROM flight_crews"):
        duties[row.employee_id].add(row.flight_code)
    return duties


@pytest.mark.runs("assign_crew_statements")
def test_crew_statements_apply_in_order(result, folder):
    flight_codes = column(folder, "flights", "flight_code")
    employee_ids = column(folder, "employees", "employee_id")
    existing_ids = column(folder, "flight_crews", "flight_crew_id")
    existing_pairs = set(
        select(folder, "SELECT flight_code, employee_id FROM flight_crews")
    )
    expected = []
    for statement_id, rows in groupby(
        select(folder, f"{CREW_INSERTS_SQL} ORDER BY statement_id"),
        lambda r: r.statement_id,
    ):
        rows = list(rows)
        new_ids = [row.flight_crew_id for row in rows if row.flight_crew_id is not None]
        new_pairs = [(row.flight_code, row.employee_id) for row in rows]
        violations = {
            get_rejection_reason(row, flight_codes, employee_ids) for row in rows
        }
        violations.add(
            len(set(new_ids) - existing_ids) < len(new_ids) and "primary_key"
        )
        violations.add(
            len(set(new_pairs) - existing_pairs) < len(new_pairs) and "unique"
        )
        reason = next(
            filter(
                violations.__contains__,
                ("not_null", "foreign_key", "primary_key", "unique"),
            ),
            None,
        )
        if reason is None:
            existing_ids.update(new_ids)
            existing_pairs.update(new_pairs)
        expected.append((statement_id, len(rows), reason))
    assert_same_rows(result, expected)


@pytest.mark.runs("assign_crews_without_overlap")
def test_rejects_overlapping_assignments(result, folder):
    flight_codes = column(folder, "flights", "flight_code")
    employee_ids = column(folder, "employees", "employee_id")
    timed_flights = {
        flight.flight_code: flight for flight in select(folder, "FROM timed_flights")
    }
    duties, expected = read_stored_duties(folder), []
    for row in select(folder, f"{CREW_INSERTS_SQL} ORDER BY row_id"):
        assigned_codes, reason = duties[row.employee_id], get_rejection_reason(
            row, flight_codes, employee_ids
        )
        if reason is None and row.flight_code in assigned_codes:
            reason = "unique"
        if reason is None and row.flight_code in timed_flights:
            reason = (
                "overlap"
                if any(
                    overlap(timed_flights[row.flight_code], timed_flights[c])
                    for c in assigned_codes & timed_flights.keys()
                )
                else None
            )
        if reason is None:
            assigned_codes.add(row.flight_code)
        expected.append((row.row_id, reason))
    assert_same_rows(result, expected)


@pytest.mark.runs("allocate_seat_pairs")
def test_allocates_seat_pairs_in_request_time_order(result, folder):
    pairs_by_flight = defaultdict(list)
    reserved_by_flight = defaultdict(set)
    expected = []
    for pair in select(folder, "FROM adjacent_seat_pairs ORDER BY first_seat"):
        pairs_by_flight[pair.flight_code].append(pair)
    for search in select(
        folder, "FROM resolved_searches ORDER BY requested_at, request_id"
    ):
        reserved_seats = reserved_by_flight[search.flight_code]
        eligible_pairs = (
            pair[1:3]
            for pair in pairs_by_flight[search.flight_code]
            if not (search.query_mode and pair.crosses_aisle)
        )
        seats = next(
            (pair for pair in eligible_pairs if reserved_seats.isdisjoint(pair)),
            (None, None),
        )
        reserved_seats.update(seats)
        expected.append((search.request_id, search.flight_code, *seats))
    assert_same_rows(result, expected)


@pytest.mark.runs("book_seats_first_come")
def test_books_requested_seats_atomically(result, folder):
    flight_codes = column(folder, "flights", "flight_code")
    held_seats = set(
        select(
            folder,
            "SELECT flight_code, seat_id FROM passengers JOIN bookings USING (booking_number)",
        )
    )
    seats_by_request = defaultdict(set)
    seat_owners = {}
    expected = []
    for row in select(folder, "FROM seats_requested"):
        seats_by_request[row.request_id].add((row.flight_code, row.seat_id))
    for request in select(
        folder, "SELECT DISTINCT * FROM booking_requests ORDER BY request_id"
    ):
        requested_seats = seats_by_request[request.request_id]
        if not {request.flight_code, request.return_code} <= flight_codes:
            outcome = ("unknown_flight", None)
        elif requested_seats & held_seats:
            outcome = ("seat_held", None)
        elif conflicting_requests := [
            seat_owners[seat] for seat in requested_seats if seat in seat_owners
        ]:
            outcome = ("seat_lost", min(conflicting_requests))
        else:
            outcome = ("granted", None)
            seat_owners.update(dict.fromkeys(requested_seats, request.request_id))
        expected.append((request.request_id, *outcome))
    assert_same_rows(result, expected)


@pytest.mark.runs("travel_circles")
def test_travel_circles_are_connected_components_of_shared_bookings(result, folder):
    component_by_person = {
        person: {person}
        for person in column(folder, "passengers", "person_id") - {None}
    }
    parties_sql = "SELECT list(person_id) FROM passengers WHERE booking_number IS NOT NULL AND person_id IS NOT NULL"
    for (party,) in select(folder, f"{parties_sql} GROUP BY booking_number"):
        for left, right in pairwise(party):
            smaller, larger = sorted(
                (component_by_person[left], component_by_person[right]), key=len
            )
            if smaller is not larger:
                larger |= smaller
                component_by_person.update(dict.fromkeys(smaller, larger))
    components = {
        id(component): component for component in component_by_person.values()
    }.values()
    labeled_components = [(component, min(component)) for component in components]
    assert_same_rows(
        result,
        [
            (person, label, len(component))
            for component, label in labeled_components
            for person in component
        ],
    )


@pytest.mark.runs("airport_reachability")
def test_reachability_returns_minimum_leg_counts(result, folder):
    edges_sql = "SELECT originating_airport AS a, destination_airport AS b FROM flight_schedules WHERE a <> b"
    min_legs = dict.fromkeys(select(folder, edges_sql), 1)
    for stop, origin, destination in permutations(
        {airport for edge in min_legs for airport in edge}, 3
    ):
        if (origin, stop) in min_legs and (stop, destination) in min_legs:
            legs_via_stop = min_legs[origin, stop] + min_legs[stop, destination]
            min_legs[origin, destination] = min(
                legs_via_stop, min_legs.get((origin, destination), legs_via_stop)
            )
    assert_same_rows(
        result,
        [
            (*route, count, min_legs.get(route[::-1]))
            for route, count in min_legs.items()
        ],
    )


@pytest.mark.runs("earliest_arrivals")
def test_earliest_arrivals(result, folder):
    flights = select(
        folder, "FROM timed_flights WHERE origin <> destination ORDER BY departure_time"
    )
    min_connection_time = timedelta(minutes=45)
    expected = []
    for origin in {flight.origin for flight in flights}:
        arrivals = {origin: datetime(2024, 3, 4) - min_connection_time}
        for flight in flights:
            if (
                flight.origin in arrivals
                and arrivals[flight.origin] + min_connection_time
                <= flight.departure_time
            ):
                arrivals[flight.destination] = min(
                    flight.arrival_time, arrivals.get(flight.destination, datetime.max)
                )
        expected += [
            (origin, airport, time)
            for airport, time in arrivals.items()
            if airport != origin
        ]
    assert_same_rows(result, expected)


def assert_valid_vacancy_assignments(result, folder):
    vacancies = select(
        folder,
        "SELECT flight_code, crew_role, unnest(range(1, vacancies + 1)) FROM crew_shortages",
    )
    assert_same_rows([row[:3] for row in result], vacancies)
    timed_flights = {
        flight.flight_code: flight for flight in select(folder, "FROM timed_flights")
    }
    roles = dict(select(folder, "SELECT employee_id, crew_role FROM employee_roles"))
    duties = read_stored_duties(folder)

    def is_eligible(employee_id, row):
        conflicts = (
            overlap(timed_flights[row.flight_code], timed_flights[code])
            for code in duties[employee_id]
            if code in timed_flights
        )
        return roles[employee_id] == row.crew_role and not any(conflicts)

    for row in (row for row in result if row.employee_id is not None):
        assert is_eligible(row.employee_id, row)
        duties[row.employee_id].add(row.flight_code)
    for row in (row for row in result if row.employee_id is None):
        assert not any(is_eligible(employee_id, row) for employee_id in roles)


@pytest.mark.runs("fill_crew_vacancies")
def test_vacancies_remain_unfilled_only_without_eligible_employees(result, folder):
    assert_valid_vacancy_assignments(result, folder)


@pytest.mark.runs("plan_crew_rosters")
def test_rosters_satisfy_connection_and_duty_time_constraints(result, folder):
    flights = select(
        folder,
        "FROM timed_flights WHERE origin IS NOT NULL AND destination IS NOT NULL",
    )
    operating_counts = Counter(
        row.flight_code for row in result if row.duty == "operating"
    )
    assert operating_counts == {flight.flight_code: 12 for flight in flights}
    timetable = {
        (flight.flight_code, flight.origin, flight.departure_time) for flight in flights
    }
    assert {
        (row.flight_code, row.origin, row.departure_time) for row in result
    } == timetable
    roles = dict(select(folder, "SELECT employee_id, crew_role FROM employee_roles"))
    rosters = defaultdict(list)
    for row in sorted(
        (row for row in result if row.employee_id is not None),
        key=lambda row: row.departure_time,
    ):
        assert roles[row.employee_id] == row.crew_role
        rosters[row.employee_id].append(row)
    for roster in rosters.values():
        duty_start = roster[0].departure_time
        for previous_leg, next_leg in pairwise(roster):
            assert next_leg.origin == previous_leg.destination
            assert next_leg.departure_time - previous_leg.arrival_time >= timedelta(
                minutes=45
            )
            if next_leg.departure_time - previous_leg.arrival_time >= timedelta(
                hours=10
            ):
                duty_start = next_leg.departure_time
            else:
                assert next_leg.arrival_time - duty_start <= timedelta(hours=14)


@pytest.mark.runs("plan_crew_rosters")
def test_rosters_use_lowest_paid_employees_and_have_vacancies_only_if_understaffed(
    result, folder
):
    crew_count = len({row.crew_number for row in result})
    for role, required_per_crew in (
        ("captain", 1),
        ("first officer", 1),
        ("cabin crew", 10),
    ):
        employees_by_salary = select(
            folder,
            f"FROM employee_roles WHERE crew_role = '{role}' ORDER BY salary, employee_id",
        )
        assigned_ids = {row.employee_id for row in result if row.crew_role == role}
        assert assigned_ids - {None} == {
            employee.employee_id
            for employee in employees_by_salary[: crew_count * required_per_crew]
        }
        assert (None in assigned_ids) == (
            len(employees_by_salary) < crew_count * required_per_crew
        )
    assert all(
        (row.employee_id is None) == (row.open_reason is not None) for row in result
    )


@pytest.mark.parametrize("dataset", ["sample"])
@pytest.mark.runs("plan_crew_rosters")
def test_rosters_meet_coverage_and_workload_balance_thresholds(result):
    """Some positions must remain unfilled: the sample has staff for 23 full crews, but any plan needs at least 26."""
    positions = [row for row in result if row.duty == "operating"]
    operating_seconds = Counter()
    assert sum(row.employee_id is not None for row in positions) > 0.95 * len(positions)
    for row in (row for row in result if row.employee_id is not None):
        operating_seconds[row.employee_id] += (row.duty == "operating") * (
            row.arrival_time - row.departure_time
        ).total_seconds()
    assert pstdev(operating_seconds.values()) < 0.4 * mean(operating_seconds.values())


@pytest.mark.runs("rebook_withdrawn_flights")
def test_rebooks_parties_on_earliest_flight_with_capacity_in_booking_order(
    result, folder
):
    flights_sql = "flights LEFT JOIN flight_schedules USING (flight_number) JOIN flight_weekday_audit USING (flight_code)"
    candidates = select(
        folder,
        f"FROM {flights_sql} WHERE on_schedule IS NOT FALSE ORDER BY flight_date, flight_code",
    )
    party_size_sql = "SELECT count(*) FROM (SELECT DISTINCT * FROM passengers) WHERE booking_number = bookings.booking_number"
    parties_sql = f"SELECT *, ({party_size_sql}) AS size FROM {flights_sql} JOIN bookings USING (flight_code) WHERE NOT on_schedule"
    vacant_seats = defaultdict(list)
    for seat in select(folder, "FROM vacant_seats ORDER BY seat_id DESC"):
        vacant_seats[seat.flight_code].append(str(seat.seat_id))

    def get_route(row):
        return row.originating_airport, row.destination_airport

    def rebook(party):
        for candidate in candidates:
            seats = vacant_seats[candidate.flight_code]
            if get_route(candidate) == get_route(party) and None not in (
                *get_route(party),
                candidate.flight_date,
            ):
                if (
                    candidate.flight_date >= party.flight_date
                    and len(seats) >= party.size
                ):
                    assigned_seats = ",".join(seats.pop() for _ in range(party.size))
                    return (
                        candidate.flight_code,
                        (candidate.flight_date - party.flight_date).days,
                        assigned_seats,
                    )
        return None, None, None

    parties = select(
        folder, f"{parties_sql} ORDER BY time_of_booking NULLS LAST, booking_number"
    )
    assert_same_rows(
        result,
        [
            (party.booking_number, party.flight_code, party.size, *rebook(party))
            for party in parties
        ],
    )


@pytest.mark.runs("retry_quarantined_rows")
def test_retry_matches_rerunning_jobs_on_updated_tables(result, folder, tmp_path):
    tables = {table: select(folder, f"FROM {table}") for table in TABLES}
    staff_sql = "FROM (SELECT DISTINCT * FROM staff_inserts) AS offered JOIN {} AS new USING (row_id) WHERE reason IS NULL"
    requests_sql = "book_round_trips_stream AS leg JOIN (SELECT DISTINCT * FROM booking_requests) USING (request_id)"
    append_queries = {
        "flight_crews": f"SELECT new.flight_crew_id, flight_code, employee_id {staff_sql.format('assign_crews')}",
        "employees": "SELECT new.employee_id, first_name, last_name, salary, position "
        + staff_sql.format("load_employees"),
        "bookings": f"SELECT booking_number, leg.flight_code, {', '.join(PURCHASE_KEY)} FROM {requests_sql}",
    }
    for table, query in append_queries.items():
        tables[table] += select(folder, query)
    late_inserts = [(flight[0], 0, *flight[1:]) for flight in tables["late_flights"]]
    tables["flights"] += select(
        write_tables(tmp_path / "late", **tables | {"flight_inserts": late_inserts}),
        "SELECT row_id, day, flight_number, aircraft_id, flight_time FROM offered_flights"
        " WHERE reason IS NULL AND row_id NOT IN (SELECT flight_code FROM flights)",
    )

    expected = []
    for job, input_table, retryable_reason, output_columns in (
        (
            "assign_crews",
            "staff_inserts",
            "foreign_key",
            "row_id, reason, flight_crew_id, 0",
        ),
        (
            "book_round_trips",
            "booking_requests",
            "unknown_flight",
            "* EXCLUDE (return_booking)",
        ),
    ):
        initial_reasons = {
            row[0]: row.reason
            for row in select(folder, f"FROM {job} WHERE reason IS NOT NULL")
        }
        retry_tables = tables | {
            input_table: [
                row
                for row in tables[input_table]
                if initial_reasons.get(row[0]) == retryable_reason
            ]
        }
        retry_rows = select(
            write_tables(tmp_path / job, **retry_tables),
            f"SELECT {output_columns} FROM {job}",
        )
        retry_outcomes = {row[0]: row[1:] for row in retry_rows}
        expected += [
            (job, key, reason, *retry_outcomes.get(key, (reason, None, 0)))
            for key, reason in initial_reasons.items()
        ]
    assert_same_rows(result, expected)


@pytest.mark.runs("admit_flights_stream")
def test_streaming_flight_admission_matches_batch_outcomes_and_generated_codes(
    result, folder
):
    batch_rows = select(
        folder, "SELECT row_id, reason, message, flight_code FROM admit_flights"
    )
    assert_same_rows(
        [(*row[:3], row.flight_code is None) for row in result],
        [(*r[:3], r[3] is None) for r in batch_rows],
    )
    assert Counter(row.flight_code for row in result) == Counter(
        row.flight_code for row in batch_rows
    )
