"""Retry quarantined rows after their missing flights or employees have been loaded."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size

from tarmac.functions.manifests import extract_records
from tarmac.operators.joins import union_by_name
from tarmac.operators.verdicts import filter_accepted, filter_rejected
from tarmac.plans.bookings.round_trips import BOOK_ROUND_TRIPS, book_round_trips
from tarmac.plans.crews.loading import (
    ASSIGN_CREWS,
    CREWS,
    LOAD_EMPLOYEES,
    select_staff_inserts,
)
from tarmac.plans.flights.admission import ADMIT_LATE_FLIGHTS
from tarmac.sources.loads import LoadJob
from tarmac.sources.schemas import INBOXES
from tarmac.sources.store import Store

# A retried request predates any requests rejected in the meantime, so it can only conflict with stored bookings.
_RETRY_BOOKINGS = replace(
    BOOK_ROUND_TRIPS,
    decide=lambda requests, store: book_round_trips(
        requests, store.flights, store.flight_schedules, store.bookings
    ),
)


def retry_quarantined_rows(store: Store) -> None:
    """Rerun all validation on crew assignments and round trips that referenced an unknown flight or employee."""
    if store.has_quarantine(ASSIGN_CREWS.name):
        ASSIGN_CREWS.retry(
            store, "foreign_key", ["row_id", "statement_id", *CREWS.columns]
        )
    if store.has_quarantine(_RETRY_BOOKINGS.name):
        _RETRY_BOOKINGS.retry(
            store, "unknown_flight", list(INBOXES["booking_requests"].columns)
        )


def load_and_recover(store: Store, load: str) -> DataFrame:
    """Load crews and bookings, then late-arriving employees and flights, and retry quarantined rows.

    Returns the final outcome of every initially rejected crew assignment and booking request.
    """
    for job in (ASSIGN_CREWS, BOOK_ROUND_TRIPS):
        job.resume(store)
    crew_results = ASSIGN_CREWS.run(
        store, select_staff_inserts(store.staff_inserts, "flight_crews"), load
    )
    booking_results = BOOK_ROUND_TRIPS.run(store, store.booking_requests, load)
    LOAD_EMPLOYEES.run(
        store, select_staff_inserts(store.staff_inserts, "employees"), load
    )
    ADMIT_LATE_FLIGHTS.run(store, store.late_flights, load)
    retry_quarantined_rows(store)

    def build_retry_report(
        job: LoadJob, results: DataFrame, new_key: str, passenger_rows: Column
    ) -> DataFrame:
        quarantined = store.quarantine(job.name).selectExpr(
            job.key, "reason AS final_reason"
        )
        output_columns = col(new_key).alias("new_key"), passenger_rows.cast(
            "bigint"
        ).alias("passenger_rows")
        initially_rejected = filter_rejected(results).selectExpr(
            job.key, "reason AS first_reason"
        )
        accepted = filter_accepted(store.journal(job.name)).select(
            job.key, *output_columns
        )
        report = (
            initially_rejected.join(quarantined, job.key, "left")
            .join(accepted, job.key, "left")
            .fillna(0, "passenger_rows")
        )
        return report.withColumnRenamed(job.key, "inbox_id").select(
            lit(job.name).alias("job"), "*"
        )

    crew_report = build_retry_report(ASSIGN_CREWS, crew_results, CREWS.key, lit(0))
    return union_by_name(
        [
            crew_report,
            build_retry_report(
                BOOK_ROUND_TRIPS,
                booking_results,
                "outbound_booking",
                2 * size(extract_records("manifest")),
            ),
        ]
    )
