"""Withdraw stored flights that violate the weekday rule, and rebook their parties on the next flight with capacity."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from tarmac.operators.joins import (
    lookup,
    prefilter_by_batch,
    union_by_name,
    anti_join_batch,
)
from tarmac.operators.numbering import number_within
from tarmac.plans.flights.routes import ROUTE_KEY, get_stored_routes
from tarmac.plans.flights.schedule import flight_weekday_audit
from tarmac.plans.seats.seat_maps import build_seat_map, count_set_bits
from tarmac.plans.seats.vacancy import vacant_seats
from tarmac.session import concurrently, shuffle_partitions_for
from tarmac.sources.scratch import materialize, materialize_counted, temporary_scratch
from tarmac.sources.store import Store
from tarmac.sources.tables import Tables

JOB_NAME = "rebook_withdrawn_flights"

_ASSIGNMENT_SCHEMA = {
    "booking_number": "bigint",
    "flight_code": "bigint",
    "taken": "bigint",
}


def rebook_withdrawn_flights(store: Store) -> DataFrame:
    """Withdraw off-schedule flights, unassign their crews, and rebook or quarantine their bookings. Returns the plan.

    The plan is persisted before any table changes, and every step is idempotent, so an interrupted run can be
    completed by rerunning it. Other loads are blocked until then.
    """
    name = f"{len((store.root / f'journal/{JOB_NAME}').names()) + 1:06d}"
    pending_dir = store.root / f"pending/{JOB_NAME}/{name}"
    journal_dir = store.root / f"journal/{JOB_NAME}/{name}"
    with temporary_scratch(store.spark):
        audit = flight_weekday_audit(store.flights, store.schedule_weekdays)
        withdrawn, withdrawn_count = materialize_counted(
            audit.where("NOT on_schedule").select("flight_code")
        )
        if not pending_dir.exists():
            store.require_no_pending_loads()
            pending_dir.publish(plan_rebooking(withdrawn, store))

        def delete_withdrawn_rows(table: str) -> None:
            rows = store.read(table)
            candidates = prefilter_by_batch(
                rows, withdrawn, withdrawn_count, ["flight_code"]
            )
            store.retire_keys(
                table, candidates.join(withdrawn, "flight_code", "left_semi")
            )
            store.replace_rows(
                table, anti_join_batch(rows, withdrawn, withdrawn_count, "flight_code")
            )

        move_tasks = (
            partial(move, store, pending_dir.read(), name)
            for move in (_move_passengers, _move_bookings)
        )
        concurrently(
            store.spark, *move_tasks, partial(delete_withdrawn_rows, "flight_crews")
        )
        # Delete the flights last: a rerun can only identify the withdrawn flights while they are still stored.
        delete_withdrawn_rows("flights")
    pending_dir.move_to(journal_dir)
    return journal_dir.read()


def plan_rebooking(withdrawn: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per booking on a withdrawn flight, with ``new_flight_code`` and ``new_seats`` if rebookable.

    In booking order, each party is assigned the earliest flight on its route, on or after its original date, that
    can seat the whole party.
    """
    affected = prefilter_by_batch(
        tables.bookings, withdrawn, withdrawn.count(), ["flight_code"]
    )
    affected, party_count = materialize_counted(
        lookup(affected, withdrawn, "flight_code", "left_semi")
    )
    passengers = prefilter_by_batch(
        tables.passengers, affected, party_count, ["booking_number"]
    )
    passengers = passengers.join(affected, "booking_number", "left_semi").distinct()
    party_sizes = passengers.groupBy("booking_number").agg(
        count("*").alias("party_size")
    )
    routes = (
        get_stored_routes(tables)
        .where("flight_date IS NOT NULL")
        .withColumn("day", unix_date("flight_date"))
    )
    parties = affected.join(party_sizes, "booking_number", "left").fillna(
        0, "party_size"
    )
    parties = materialize(
        lookup(parties, routes.select("flight_code", *ROUTE_KEY, "day"), "flight_code")
    )

    remaining_flights = routes.join(withdrawn, "flight_code", "left_anti")
    candidate_flights = lookup(
        remaining_flights, parties.select(*ROUTE_KEY).distinct(), ROUTE_KEY, "left_semi"
    )
    bookings = lookup(tables.bookings, candidate_flights, "flight_code", "left_semi")
    with shuffle_partitions_for(tables.spark, tables.passengers.count()):
        seat_map = materialize(
            build_seat_map(
                candidate_flights, tables.aircraft_seats, bookings, tables.passengers
            )
        )
    assignments = materialize(
        assign_first_fit(
            parties,
            seat_map.groupBy("flight_code", *ROUTE_KEY, "day").agg(
                count_set_bits("vacant")
            ),
        )
    )

    target_seat_map = lookup(
        seat_map,
        assignments.select("flight_code").distinct(),
        "flight_code",
        "left_semi",
    )
    vacant_by_flight = vacant_seats(target_seat_map, tables.aircraft_seats).groupBy(
        "flight_code"
    )
    vacant_by_flight = vacant_by_flight.agg(
        sort_array(collect_list("seat_id")).alias("seat_ids")
    )
    rebookings = lookup(
        lookup(assignments, routes, "flight_code"), vacant_by_flight, "flight_code"
    ).selectExpr(
        "booking_number",
        "flight_code AS new_flight_code",
        "day AS new_day",
        "taken",
        "seat_ids",
    )
    return parties.join(rebookings, "booking_number", "left").selectExpr(
        "booking_number",
        "flight_code",
        "party_size",
        "new_flight_code",
        "new_day - day AS delay_days",
        "slice(coalesce(seat_ids, array()), int(taken) + 1, int(party_size)) AS new_seats",
    )


def assign_first_fit(parties: DataFrame, flight_capacity: DataFrame) -> DataFrame:
    """Assign each party to the first flight it fits, if any. ``taken`` counts the seats assigned to earlier parties.

    A party with no passengers gets the next flight, with ``taken`` set to 0. Every other assignment depends on all
    earlier ones on its route, so routes run in parallel, each as one sorted pass with a counter per flight. Parties
    that cannot fit are pruned first, so the pass is bounded by the number of seats rather than bookings.
    """
    flights = flight_capacity.toDF("flight_code", *ROUTE_KEY, "day", "seats")
    queue = parties.dropna(subset=list(ROUTE_KEY)).selectExpr(
        *ROUTE_KEY, "day", "party_size AS seats", "booking_number", "time_of_booking"
    )
    queue = lookup(
        queue,
        materialize(_summarize_upcoming_capacity(queue, flights)),
        [*ROUTE_KEY, "day"],
        "inner",
    )
    empty_parties = queue.where("seats = 0").selectExpr(
        "booking_number", "next_flight AS flight_code", "0L AS taken"
    )

    # Capacity only decreases, so a party is seated only if all earlier ones with the same day and size were.
    booking_order = asc_nulls_last("time_of_booking"), "booking_number"
    ranked = number_within(
        queue.where("seats BETWEEN 1 AND most_seats"),
        [*ROUTE_KEY, "day", "seats"],
        booking_order,
        "place",
    )
    rows = union_by_name(
        [flights, ranked.where("place * seats <= all_seats")]
    ).repartition(*ROUTE_KEY)
    rows = rows.sortWithinPartitions(
        *ROUTE_KEY, isnull("flight_code"), *booking_order, "day", "flight_code"
    )
    rows = rows.select("booking_number", "flight_code", "day", "seats", *ROUTE_KEY)
    return union_by_name(
        [
            rows.mapInArrow(
                _serve, ", ".join(map(" ".join, _ASSIGNMENT_SCHEMA.items()))
            ),
            empty_parties,
        ]
    )


def _summarize_upcoming_capacity(queue: DataFrame, flights: DataFrame) -> DataFrame:
    """For each route and day with upcoming flights, return the next flight and the total and maximum vacant seats."""
    flight_key = when(isnotnull("flight_code"), struct("day", "flight_code"))
    daily = union_by_name([flights, queue.select(*ROUTE_KEY, "day")]).groupBy(
        *ROUTE_KEY, "day"
    )
    daily = daily.agg(
        F.min(flight_key).alias("flight"),
        F.sum("seats").alias("seats"),
        F.max("seats").alias("most"),
    )
    upcoming_window = Window.partitionBy(*ROUTE_KEY).orderBy(desc("day"))
    return daily.select(
        *ROUTE_KEY,
        "day",
        F.min("flight").over(upcoming_window)["flight_code"].alias("next_flight"),
        F.sum("seats").over(upcoming_window).alias("all_seats"),
        F.max("most").over(upcoming_window).alias("most_seats"),
    ).where("next_flight IS NOT NULL")


def _serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_route = None
    for batch in batches:
        assignments = []
        for booking, flight_code, day, seats, *route in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if route != current_route:
                current_route = route
                flights = []
                taken = []
                search_offsets = {}
            if flight_code is not None:
                flights.append((day, seats, flight_code))
                taken.append(0)
                continue
            # Capacity only decreases, so resume from where the last search for this day and party size ended.
            idx = search_offsets.get((day, seats), 0)
            while idx < len(flights) and (
                flights[idx][0] < day or flights[idx][1] - taken[idx] < seats
            ):
                idx += 1
            search_offsets[day, seats] = idx
            if idx < len(flights):
                assignments.append(
                    dict(
                        zip(
                            _ASSIGNMENT_SCHEMA,
                            (booking, flights[idx][2], taken[idx]),
                            strict=True,
                        )
                    )
                )
                taken[idx] += seats
        if assignments:
            yield pa.RecordBatch.from_pylist(assignments)


def _move_passengers(store: Store, plan: DataFrame, name: str) -> None:
    unaffected, affected = _quarantine_stranded_rows(store, "passengers", plan, name)
    rebookings = plan.where("new_flight_code IS NOT NULL").select(
        "booking_number", "new_seats"
    )
    # New seats are assigned in the same ascending order as the old ones, so reseating is idempotent.
    party_window = Window.partitionBy("booking_number").orderBy(
        "seat_id", *affected.columns
    )
    reseated = (
        affected.groupBy(*affected.columns)
        .count()
        .join(rebookings, "booking_number")
        .withColumn("seat_id", element_at("new_seats", row_number().over(party_window)))
        .withColumn("copy", explode(sequence(lit(1), "count")))
    )
    store.replace_rows("passengers", union_by_name([unaffected, reseated]))


def _move_bookings(store: Store, plan: DataFrame, name: str) -> None:
    unaffected, affected = _quarantine_stranded_rows(store, "bookings", plan, name)
    store.retire_keys("bookings", plan.where("new_flight_code IS NULL"))
    rebookings = plan.where("new_flight_code IS NOT NULL").selectExpr(
        "booking_number", "new_flight_code AS flight_code"
    )
    store.replace_rows(
        "bookings",
        union_by_name(
            [
                unaffected,
                affected.drop("flight_code").join(rebookings, "booking_number"),
            ]
        ),
    )


def _quarantine_stranded_rows(
    store: Store, table: str, plan: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Quarantine a table's rows that cannot be rebooked. Returns the rows unaffected and affected by the plan."""
    rows = store.read(table)
    party_count = plan.count()
    affected = prefilter_by_batch(rows, plan, party_count, ["booking_number"]).join(
        plan, "booking_number", "left_semi"
    )
    affected = materialize(affected.select(*rows.columns))
    stranded = plan.where("new_flight_code IS NULL").select(
        "booking_number", lit("stranded").alias("reason")
    )
    (store.quarantine_folder(f"stranded_{table}") / name).publish(
        affected.join(stranded, "booking_number")
    )
    return anti_join_batch(rows, plan, party_count, "booking_number"), affected
