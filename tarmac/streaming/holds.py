"""Stateful seat holds: reserve the pair offered to a search until a booking request confirms it or the hold expires.

Each flight's state consists of its active holds and confirmed seats, both bounded by cabin size, and the buffered
requests that the watermark has not yet passed. Requests are processed in event-time order once both inboxes have
advanced past them, so outcomes are independent of micro-batch boundaries, restarts and lag between the inboxes.
Event-time timeouts trigger processing for flights that receive no further events.

Reading and writing a state key costs far more than processing a flight's few requests, so many flights share a key.
"""

import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tarmac.functions.times import epoch_microsecond
from tarmac.operators.joins import union_by_name
from tarmac.plans.flights.routes import FLIGHT_LOOKUP_KEY
from tarmac.plans.seats.seat_maps import iter_seat_ids
from tarmac.plans.seats.vacancy import disallows_cross_aisle
from tarmac.sources.folders import Folder

HOLD_MINUTES = 30

# A flight's requests from each micro-batch are buffered in state, at 32 bytes each, so batches are kept small.
BATCH_BYTES = 256 << 20

# Average flights per state key, and the minimum number of keys, which gives a new stream room to grow.
FLIGHTS_PER_GROUP = 512
_MIN_GROUPS = 64

# In epoch microseconds. Later than the expiry of any hold that starts before the year 10000.
END_OF_TIME = 260_000_000_000_000_000

# Event types. A search's type is also the index into a section's two bitmasks.
ANY_PAIR, TRUE_PAIR, BOOKING, TICK = range(4)

_ROWS_PER_CHUNK = 10_000

_STATE_SCHEMA = "cabins binary, waiting binary, holds binary, confirmed binary"
_OUTCOME_COLUMNS = {
    "request_id": "bigint",
    "flight": "bigint",
    "seat": "bigint",
    "outcome": "string",
    "booking": "bigint",
}


def get_available_cabins(seat_map: DataFrame) -> DataFrame:
    """Aggregate a flight lookup's seat map into a ``cabin`` per flight: sections with a vacant pair and both masks."""
    sections = collect_list(
        expr("IF(pairs != 0, array(section, pairs, strict_pairs), NULL)")
    )
    return seat_map.groupBy(*FLIGHT_LOOKUP_KEY, "flight_code").agg(
        flatten(sort_array(sections)).alias("cabin")
    )


def get_or_init_group_count(metadata_dir: Folder, num_flights: int) -> int:
    """Return the number of state keys that flights are hashed into. State depends on it, so it is persisted once."""
    if not metadata_dir.names():
        (
            metadata_dir / str(max(ceil(num_flights / FLIGHTS_PER_GROUP), _MIN_GROUPS))
        ).make()
    return int(metadata_dir.names()[0])


def declare_complete(ticks: Folder, microsecond: Column) -> None:
    """Write a heartbeat marking input before ``microsecond`` as complete, so holds expire even with idle inboxes."""
    (ticks / uuid.uuid4().hex).publish(
        ticks.spark.range(0, 1, 1, 1).select(microsecond.alias("at"))
    )


def hold_seat_pairs(
    searches: DataFrame,
    requests: DataFrame,
    cabins: DataFrame,
    ticks: Folder,
    hold_duration: timedelta = timedelta(minutes=HOLD_MINUTES),
    lateness: timedelta = timedelta(0),
    num_groups: int = _MIN_GROUPS,
) -> DataFrame:
    """Return a stream of each search's final ``outcome``, with its seats and the ``confirmed_by`` booking request.

    A search holds the lowest eligible pair that is neither held nor confirmed for ``hold_duration``, end inclusive.
    A booking request confirms its flight's oldest active hold. Redelivered rows are deduplicated. Rows may arrive up
    to ``lateness`` out of order; later rows are not dropped, but have their event time clamped to the watermark.
    ``num_groups`` must stay the same across restarts.
    """
    hold_time, delay = (
        duration // timedelta(microseconds=1) for duration in (hold_duration, lateness)
    )
    ticks.make()
    heartbeats = ticks.spark.readStream.schema("at bigint").parquet(
        ticks.path, recursiveFileLookup=True
    )
    heartbeats = heartbeats.selectExpr(
        f"at + {delay} AS at", f"{TICK} AS kind", "0L AS request_id"
    )

    def build_events(df: DataFrame, time_col: str, event_type: Column) -> DataFrame:
        event_time = epoch_microsecond(col(time_col)).alias("at")
        request_events = df.dropna(subset=time_col).select(
            event_time, event_type.alias("kind"), "request_id", "flight_code", "cabin"
        )
        events = union_by_name([request_events, heartbeats])
        watermarked = events.withColumn("time", timestamp_micros("at")).withWatermark(
            "time", f"{delay} microseconds"
        )
        # Spark drops rows whose event time is behind the watermark, but keeps rows whose event time is null.
        null_event_time = expr("timestamp(NULL)").alias(
            "time", metadata=watermarked.schema["time"].metadata
        )
        return watermarked.select(*events.columns, null_event_time)

    search_type = when(disallows_cross_aisle(), TRUE_PAIR).otherwise(ANY_PAIR)
    search_events = build_events(
        searches.join(cabins, list(FLIGHT_LOOKUP_KEY), "left"),
        "requested_at",
        search_type,
    )
    booking_events = build_events(
        requests.join(cabins, "flight_code", "left"), "time_of_booking", lit(BOOKING)
    )

    # Unknown and full flights need no state, so their rows are salted across negative and positive lanes respectively.
    salt = f"1 + pmod(xxhash64(request_id), {ticks.spark.conf.get('spark.sql.shuffle.partitions')})"
    lane = expr(
        f"CASE WHEN cabin IS NULL THEN -({salt}) WHEN size(cabin) = 0 THEN {salt} ELSE 0 END"
    )
    keyed = (
        search_events.union(booking_events)
        .dropDuplicates(["kind", "request_id"])
        .withColumn("lane", lane)
        .fillna(0, "flight_code")
    )
    group_id = expr(f"int(IF(lane = 0, pmod(xxhash64(flight_code), {num_groups}), 0))")
    grouped = keyed.withColumn("group", group_id).groupBy("group", "lane")
    schema = ", ".join(map(" ".join, _OUTCOME_COLUMNS.items()))
    timeout = GroupStateTimeout.EventTimeTimeout
    return grouped.applyInPandasWithState(
        partial(_serve, hold_time), schema, _STATE_SCHEMA, "append", timeout
    ).selectExpr(
        "request_id",
        "IF(outcome = 'unknown_flight', NULL, flight) AS flight_code",
        "IF(outcome IN ('confirmed', 'expired'), seat, NULL) AS first_seat",
        "first_seat + 1 AS second_seat",
        "outcome",
        "IF(outcome = 'confirmed', booking, NULL) AS confirmed_by",
    )


def _serve(
    hold_time: int, key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    _, lane = key
    if lane:
        rejection = {
            "seat": 0,
            "outcome": "no_pair" if lane > 0 else "unknown_flight",
            "booking": 0,
        }
        for pdf in frames:
            yield pdf.assign(flight=pdf["flight_code"], **rejection).loc[
                pdf["kind"] < BOOKING, list(_OUTCOME_COLUMNS)
            ]
        return

    watermark_ms = state.getCurrentWatermarkMs()
    watermark_us = 1000 * watermark_ms if watermark_ms else -END_OF_TIME
    flight_group = _FlightGroupState(hold_time, *(state.getOption or (b"",) * 4))
    flight_group.receive(frames, watermark_us)
    outcomes = list(flight_group.advance(watermark_us))

    if (next_due_us := flight_group.next_due()) is None and not len(
        flight_group.confirmed
    ):
        state.remove()
    else:
        state.update(flight_group.packed())
    if next_due_us is not None:
        state.setTimeoutTimestamp(max(next_due_us // 1000, watermark_ms, 1))
    if outcomes:
        yield pd.DataFrame(outcomes, columns=list(_OUTCOME_COLUMNS))


class _FlightGroupState:
    """State for one group of flights, stored in flat arrays. Only flights with activity are unpacked.

    Rows are (event time, event type, request ID, flight) in ``waiting``, (flight, section, mask, strict mask) in
    ``cabins``, (flight, expiry time, request ID, seat) in ``holds`` and (flight, seat) in ``confirmed``.
    """

    def __init__(
        self,
        hold_time: int,
        cabins: bytes,
        waiting: bytes,
        holds: bytes,
        confirmed: bytes,
    ):
        self.hold_time = hold_time
        self.confirmed = np.frombuffer(confirmed, np.int64).reshape(-1, 2)
        self.cabins, self.waiting, self.holds = (
            np.frombuffer(buffer, np.int64).reshape(-1, 4)
            for buffer in (cabins, waiting, holds)
        )

    def packed(self) -> tuple[bytearray, ...]:
        """Serialize the state. Every request carries its cabin, so only cabins with buffered requests are kept."""
        referenced_cabins = self.cabins[np.isin(self.cabins[:, 0], self.waiting[:, 3])]
        return tuple(
            bytearray(array.tobytes())
            for array in (referenced_cabins, self.waiting, self.holds, self.confirmed)
        )

    def receive(self, frames: Iterable[pd.DataFrame], watermark_us: int) -> None:
        event_chunks, cabins = [self.waiting], {}
        for pdf in filter(len, frames):
            event_times, *other_cols, flight_codes = (
                pdf[name].to_numpy()
                for name in ("at", "kind", "request_id", "flight_code")
            )
            cabins.update(
                zip(flight_codes.tolist(), pdf["cabin"].tolist(), strict=True)
            )
            event_chunks.append(
                np.column_stack(
                    [np.maximum(event_times, watermark_us), *other_cols, flight_codes]
                )
            )
        if cabins:
            flight_codes = np.array(list(cabins), np.int64)
            section_flights = flight_codes.repeat(
                [len(cabin) // 3 for cabin in cabins.values()]
            )
            sections = np.column_stack(
                [section_flights, np.concatenate(list(cabins.values())).reshape(-1, 3)]
            )
            self.cabins = np.concatenate(
                [self.cabins[~np.isin(self.cabins[:, 0], flight_codes)], sections],
                dtype=np.int64,
            )
            self.waiting = np.concatenate(event_chunks, dtype=np.int64)

    def next_due(self) -> int | None:
        """Return the earliest buffered event time or hold expiry, or ``None`` if there is neither."""
        return min(
            (
                int(times.min())
                for times in (self.waiting[:, 0], self.holds[:, 1])
                if len(times)
            ),
            default=None,
        )

    def advance(self, watermark_us: int) -> Iterator[tuple]:
        """Process events and expiries before the watermark and yield outcomes. On ties, searches precede bookings."""
        if (next_due_us := self.next_due()) is None or next_due_us >= watermark_us:
            return
        is_due = self.waiting[:, 0] < watermark_us
        due_events, self.waiting = self.waiting[is_due], self.waiting[~is_due]
        sorted_events = due_events[
            np.lexsort(
                (
                    due_events[:, 2],
                    due_events[:, 1] == BOOKING,
                    due_events[:, 0],
                    due_events[:, 3],
                )
            )
        ]
        searched_flights = np.unique(due_events[due_events[:, 1] != BOOKING, 3])
        cabins, confirmed = (
            _group_by_flight(rows[np.isin(rows[:, 0], searched_flights)])
            for rows in (self.cabins, self.confirmed)
        )
        active_holds = _group_by_flight(self.holds)
        newly_confirmed = []

        for flight_code, events in groupby(_rows(sorted_events), itemgetter(3)):
            holds, sold_out_types = active_holds.setdefault(flight_code, deque()), set()
            reserved_pairs = {
                row[-1]
                for rows in (confirmed.get(flight_code, ()), holds)
                for row in rows
            }
            for event_time, event_type, request_id, _ in events:
                while holds and holds[0][1] < event_time:
                    _, _, search_id, seat = holds.popleft()
                    reserved_pairs.discard(seat)
                    sold_out_types.clear()
                    yield search_id, flight_code, seat, "expired", 0
                if event_type == BOOKING:
                    if holds:
                        _, _, search_id, seat = holds.popleft()
                        newly_confirmed.append((flight_code, seat))
                        yield search_id, flight_code, seat, "confirmed", request_id
                elif (
                    event_type in sold_out_types
                    or (
                        seat := _find_lowest_free_pair(
                            cabins[flight_code], event_type, reserved_pairs
                        )
                    )
                    is None
                ):
                    sold_out_types.add(event_type)
                    yield request_id, flight_code, 0, "no_pair", 0
                else:
                    holds.append(
                        (flight_code, event_time + self.hold_time, request_id, seat)
                    )
                    reserved_pairs.add(seat)

        for holds in active_holds.values():
            while holds and holds[0][1] < watermark_us:
                flight_code, _, search_id, seat = holds.popleft()
                yield search_id, flight_code, seat, "expired", 0
        self.holds = np.array(
            [hold for holds in active_holds.values() for hold in holds], np.int64
        ).reshape(-1, 4)
        self.confirmed = np.concatenate(
            [self.confirmed, np.array(newly_confirmed, np.int64).reshape(-1, 2)]
        )


def _find_lowest_free_pair(
    cabin: Iterable[list[int]], search_type: int, reserved_pairs: set[int]
) -> int | None:
    for _, section, *masks in cabin:
        for seat in iter_seat_ids(section, masks[search_type]):
            if reserved_pairs.isdisjoint((seat - 1, seat, seat + 1)):
                return seat
    return None


def _group_by_flight(rows: np.ndarray) -> dict[int, deque]:
    """Group rows by the flight code in their first column, preserving row order within each flight."""
    return {
        code: deque(group)
        for code, group in groupby(
            _rows(rows[rows[:, 0].argsort(kind="stable")]), itemgetter(0)
        )
    }


def _rows(rows: np.ndarray) -> Iterator[list[int]]:
    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        yield from rows[start : start + _ROWS_PER_CHUNK].tolist()
