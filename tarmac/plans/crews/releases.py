"""Resolve overlaps in the stored crew assignments while retaining as much flight time as possible."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarmac.operators.joins import lookup
from tarmac.plans.flights.routes import get_stored_timed_flights
from tarmac.sources.scratch import materialize, temporary_scratch
from tarmac.sources.store import Store

JOB_NAME = "release_crew_overlaps"

_RETAINED_COLUMNS = ("employee_id", "flight_crew_id", "kept_minutes")
_ROWS_PER_BATCH = 10_000


def release_crew_overlaps(store: Store) -> DataFrame:
    """Quarantine the released crew rows and return the plan. Released ids remain reserved.

    The plan is written before the table is modified, so an interrupted run can be completed by rerunning it.
    """
    run_id = f"{len((store.root / f'journal/{JOB_NAME}').names()) + 1:06d}"
    pending_dir = store.root / f"pending/{JOB_NAME}/{run_id}"
    journal_dir = store.root / f"journal/{JOB_NAME}/{run_id}"
    if not pending_dir.exists():
        store.require_no_pending_loads()
        with temporary_scratch(store.spark):
            pending_dir.publish(
                plan_releases(store.flight_crews, get_stored_timed_flights(store))
            )
    plan = pending_dir.read()
    released = plan.where("released").drop("released", "kept_minutes")
    (store.quarantine_folder(JOB_NAME) / run_id).publish(
        released.withColumn("reason", lit("overlap"))
    )
    store.retire_keys("flight_crews", released)
    store.replace_rows("flight_crews", plan.where("NOT released"))
    pending_dir.move_to(journal_dir)
    return journal_dir.read(plan.schema)


def plan_releases(crews: DataFrame, timed_flights: DataFrame) -> DataFrame:
    """Flag the crew rows to remove as ``released``, and add each employee's maximum achievable ``kept_minutes``.

    This is weighted interval scheduling. Duties with identical times are deduplicated before the shuffle. Each
    employee's duties are then streamed in arrival order with at most one state entry per minute, so the date range
    bounds both the shuffle size and the state.
    """
    duties = lookup(
        crews, timed_flights.select("flight_code", "departs", "arrives"), "flight_code"
    )
    intervals = (
        duties.dropna(subset="arrives")
        .groupBy("employee_id", "arrives", "departs")
        .agg(F.min("flight_crew_id"))
    )
    sorted_intervals = intervals.repartition("employee_id").sortWithinPartitions(
        "employee_id", "arrives", "departs"
    )
    retained = materialize(
        sorted_intervals.mapInArrow(
            _keep, ", ".join(f"{name} bigint" for name in _RETAINED_COLUMNS)
        )
    )

    flagged = duties.join(
        retained.selectExpr("flight_crew_id", "true AS kept"), "flight_crew_id", "left"
    )
    with_totals = lookup(
        flagged, retained.drop("flight_crew_id").distinct(), "employee_id"
    ).fillna(0, "kept_minutes")
    return with_totals.selectExpr(
        *crews.columns,
        "arrives IS NOT NULL AND kept IS NULL AS released",
        "kept_minutes",
    )


def find_longest_schedule(
    duties: Iterable[tuple[int, int, int]],
) -> tuple[int, list[int]]:
    """Return the minutes and duty ids of the longest non-overlapping schedule, given sorted (arrival, departure, id) rows."""
    # Track the best schedule at each arrival time where it improved, as (total minutes, linked list of duty ids).
    arrivals, best_schedules = [], [(0, None)]
    for arrives, departs, duty_id in duties:
        minutes, previous_node = best_schedules[bisect_right(arrivals, departs)]
        if (minutes := minutes + arrives - departs) > best_schedules[-1][0]:
            if arrivals and arrivals[-1] == arrives:
                del arrivals[-1], best_schedules[-1]
            arrivals.append(arrives)
            best_schedules.append((minutes, (duty_id, previous_node)))
    (minutes, node), retained_ids = best_schedules[-1], []
    while node:
        duty_id, node = node
        retained_ids.append(duty_id)
    return minutes, retained_ids


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    schedules = (
        (employee_id, *find_longest_schedule(row[1:] for row in group))
        for employee_id, group in groupby(rows, itemgetter(0))
    )
    retained_rows = (
        (employee_id, duty_id, minutes)
        for employee_id, minutes, duty_ids in schedules
        for duty_id in duty_ids
    )
    while batch := list(islice(retained_rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*batch, strict=True)],
            _RETAINED_COLUMNS,
        )
