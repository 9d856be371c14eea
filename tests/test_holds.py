"""Tests for streaming seat holds: parity with a sequential replay, and live input across restarts."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from shutil import copy

import pytest

from tarmac.sources.folders import Folder
from tarmac.streaming.holds import FLIGHTS_PER_GROUP, get_or_init_group_count
from tarmac.streaming.queries import hold_seat_pairs_stream
from tests.support import assert_same_rows, collect_rows, select, write_tables

HOLD_DURATION = timedelta(minutes=30)


def simulate_hold_outcomes(folder) -> list[tuple]:
    pairs_by_flight = defaultdict(list)
    for pair in select(folder, "FROM adjacent_seat_pairs ORDER BY first_seat"):
        pairs_by_flight[pair.flight_code].append(pair)
    events = select(
        folder,
        """SELECT requested_at, false AS books, request_id, flight_code, query_mode FROM resolved_searches
        UNION SELECT time_of_booking, true, request_id, flight_code, 0 FROM booking_requests
        WHERE time_of_booking IS NOT NULL ORDER BY ALL""",
    )
    holds, outcomes = defaultdict(list), {}
    for event_time, is_booking, request_id, flight, exclude_cross_aisle in events:
        active_holds = [
            search_id
            for search_id, held_at in holds[flight]
            if event_time <= held_at + HOLD_DURATION and outcomes[search_id][5] is None
        ]
        if is_booking:
            for search_id in active_holds[:1]:
                outcomes[search_id][4:] = "confirmed", request_id
            continue
        blocking_holds = active_holds + [
            search_id
            for search_id, _ in holds[flight]
            if outcomes[search_id][5] is not None
        ]
        held_seats = {
            seat for search_id in blocking_holds for seat in outcomes[search_id][2:4]
        }
        free_pairs = [
            candidate[1:3]
            for candidate in pairs_by_flight[flight]
            if held_seats.isdisjoint(candidate[1:3])
            and not (exclude_cross_aisle and candidate.crosses_aisle)
        ]
        if free_pairs:
            holds[flight].append((request_id, event_time))
        outcome = (
            "expired"
            if free_pairs
            else "unknown_flight" if flight is None else "no_pair"
        )
        outcomes[request_id] = [
            request_id,
            flight,
            *(free_pairs or [(None, None)])[0],
            outcome,
            None,
        ]
    return list(map(tuple, outcomes.values()))


@pytest.mark.runs("hold_seat_pairs_stream")
def test_stream_matches_sequential_replay_across_batches_and_restarts(
    result, folder, dataset
):
    assert_same_rows(result, simulate_hold_outcomes(folder))
    assert len({row.outcome for row in result}) == (0 if dataset == "empty" else 4)


def test_live_stream_waits_for_slower_source_and_keeps_late_searches(spark, tmp_path):
    day, code = date(2024, 3, 10), 2**53 + 1
    seats = [(seat, "small", 1, "m") for seat in (31, 32, 33, 34)]
    data_dir = write_tables(
        tmp_path / "data",
        flights=[(code, day, "N1", "small", "1:00")],
        aircraft_seats=seats,
    )

    def at(minute: int) -> datetime:
        return datetime(2024, 3, 10, 1, 50) + timedelta(minutes=minute)

    def ingest_batch(
        batch_id: int, searches: list[tuple], bookings: list[tuple], **options
    ) -> dict:
        batch_dir = write_tables(
            tmp_path / f"parcel{batch_id}",
            seat_requests=[
                (request_id, "N1", day, 0, at(minute))
                for request_id, minute in searches
            ],
            booking_requests=[
                (request_id, code, at(minute), None, None, None, None)
                for request_id, minute in bookings
            ],
        )
        for table in ("seat_requests", "booking_requests"):
            (tmp_path / "inbox" / table).mkdir(parents=True, exist_ok=True)
            copy(
                f"{batch_dir}/{table}.parquet",
                tmp_path / "inbox" / table / f"{batch_id}.parquet",
            )
        rows = collect_rows(
            hold_seat_pairs_stream(
                session, data_dir, f"{tmp_path}/store", f"{tmp_path}/inbox", **options
            )
        )
        assert len({row.request_id for row in rows}) == len(rows) and all(
            row.flight_code == code for row in rows
        )
        return {
            row.request_id: (row.first_seat, row.outcome, row.confirmed_by)
            for row in rows
        }

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    # Searches are an hour ahead in event time, so the first two holds must not expire until bookings catch up.
    assert (
        ingest_batch(0, [(1, 0), (2, 0), (3, 30), (4, 31), (5, 62)], [(70, -5)]) == {}
    )
    expected = {
        1: (31, "confirmed", 71),
        2: (33, "expired", None),
        3: (None, "no_pair", None),
        4: (33, "expired", None),
    }
    assert ingest_batch(1, [(1, 0), (6, 63)], [(71, 30), (72, 200)]) == expected
    expected |= {
        5: (33, "expired", None),
        6: (None, "no_pair", None),
        7: (None, "no_pair", None),
    }
    assert ingest_batch(2, [(7, -600)], [(71, 30)], complete_until=at(300)) == expected


def test_flights_share_state_keys_but_keep_seats_isolated(spread_spark, tmp_path):
    day = date(2024, 3, 10)
    start = datetime(2024, 3, 1)
    codes = range(1, 301)
    data_dir = write_tables(
        tmp_path / "data",
        flights=[(code, day, f"N{code}", "small", "1:00") for code in codes],
        aircraft_seats=[(seat, "small", 1, "m") for seat in (31, 32, 33, 34)],
        seat_requests=[
            (4 * code + n, f"N{code}", day, 0, start + n * HOLD_DURATION / 1.5)
            for code in codes
            for n in range(4)
        ],
        booking_requests=[
            (code, code, start + code % 5 * HOLD_DURATION / 2, None, None, None, None)
            for code in codes
        ],
    )
    assert_same_rows(
        collect_rows(
            hold_seat_pairs_stream(spread_spark, data_dir, f"{tmp_path}/store")
        ),
        simulate_hold_outcomes(data_dir),
    )
    state_df = spread_spark.read.format("statestore").load(
        f"{tmp_path}/store/streams/seat_holds/progress"
    )
    assert 0 < state_df.count() < len(codes) / 4


def test_group_count_scales_with_flights_and_is_fixed_after_initialization(
    spark, tmp_path
):
    metadata_folder = Folder(spark, f"{tmp_path}/groups")
    assert (
        get_or_init_group_count(metadata_folder, 1000 * FLIGHTS_PER_GROUP)
        == get_or_init_group_count(metadata_folder, 5000 * FLIGHTS_PER_GROUP)
        == 1000
    )
