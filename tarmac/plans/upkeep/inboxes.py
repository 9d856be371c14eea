"""Process all four inboxes against one store in sequence, so each job sees the writes of earlier jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tarmac.operators.joins import union_by_name
from tarmac.plans.bookings.round_trips import BOOK_ROUND_TRIPS
from tarmac.plans.crews.loading import (
    ASSIGN_CREWS,
    LOAD_EMPLOYEES,
    select_staff_inserts,
)
from tarmac.plans.flights.admission import ADMIT_FLIGHTS
from tarmac.plans.seats.search import find_seat_pairs
from tarmac.sources.store import Store

_SEARCH_OUTCOME_SQL = """CASE WHEN flight_code IS NULL THEN 'unknown_flight'
                          WHEN first_seat IS NULL THEN 'no_pair'
                          ELSE 'pair_found' END"""


def work_off_inboxes(store: Store, load: str) -> DataFrame:
    """Process flights, employees, crews, bookings and searches in that order, and count each job's outcomes.

    Rerunning with the same ``load`` after an interruption skips completed work and resumes from there.
    """
    job_inputs = [
        (ADMIT_FLIGHTS, store.flight_inserts),
        (LOAD_EMPLOYEES, select_staff_inserts(store.staff_inserts, "employees")),
        (ASSIGN_CREWS, select_staff_inserts(store.staff_inserts, "flight_crews")),
        (BOOK_ROUND_TRIPS, store.booking_requests),
    ]
    load_outcomes = [
        job.run(store, input_df, load).selectExpr(
            f"'{job.name}' AS job", "coalesce(reason, 'accepted') AS outcome"
        )
        for job, input_df in job_inputs
    ]
    search_outcomes = answer_seat_requests(store, load).selectExpr(
        "'find_seat_pairs' AS job", f"{_SEARCH_OUTCOME_SQL} AS outcome"
    )
    return (
        union_by_name([*load_outcomes, search_outcomes])
        .groupBy("job", "outcome")
        .agg(count("*").alias("row_count"))
    )


def answer_seat_requests(store: Store, load: str) -> DataFrame:
    """Write the seat search results to ``answers/LOAD`` in the store, once per load, and read them back."""
    results = find_seat_pairs(
        store.seat_requests,
        store.flights,
        store.aircraft_seats,
        store.bookings,
        store.passengers,
    )
    output_dir = store.root / f"answers/{load}"
    output_dir.publish(results)
    return output_dir.read(results.schema)
