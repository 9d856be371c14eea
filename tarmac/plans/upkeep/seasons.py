"""Roll a store over from one season to the next."""

from datetime import date

from pyspark.sql import DataFrame

from tarmac.operators.joins import union_by_name
from tarmac.plans.bookings.rebooking import rebook_withdrawn_flights
from tarmac.plans.bookings.round_trips import BOOK_ROUND_TRIPS
from tarmac.plans.crews.loading import ASSIGN_CREWS, select_staff_inserts
from tarmac.plans.flights.admission import ADMIT_FLIGHTS
from tarmac.plans.upkeep.archiving import archive_flights
from tarmac.sources.loads import LoadJob
from tarmac.sources.store import Store


def close_season(
    store: Store, flown_before: date, next_season: date, load: str
) -> DataFrame:
    """Close the current season and load the next season's flights.

    Rebooks withdrawn flights, archives flown ones, loads the remaining crews and bookings, then archives the rest.

    Returns the validation results of every load, with the ``new_key`` of each accepted row. Validation only considers
    live rows, but the keys of removed rows stay reserved. After an interruption, repeating the call resumes the run
    without revalidating any row.
    """

    def run_job(job: LoadJob, input_df: DataFrame, new_key: str) -> DataFrame:
        new_key_expr = f"IF(reason IS NULL, {new_key}, NULL) AS new_key"
        results = job.run(store, input_df, load)
        return results.selectExpr(
            f"'{job.name}' AS job", f"{job.key} AS inbox_id", "reason", new_key_expr
        )

    for load_job in (ASSIGN_CREWS, BOOK_ROUND_TRIPS, ADMIT_FLIGHTS):
        load_job.resume(store)
    rebook_withdrawn_flights(store)
    archive_flights(store, flown_before)
    crew_results = run_job(
        ASSIGN_CREWS,
        select_staff_inserts(store.staff_inserts, "flight_crews"),
        "flight_crew_id",
    )
    booking_results = run_job(
        BOOK_ROUND_TRIPS, store.booking_requests, "outbound_booking"
    )
    archive_flights(store, next_season)
    return union_by_name(
        [
            crew_results,
            booking_results,
            run_job(ADMIT_FLIGHTS, store.flight_inserts, "flight_code"),
        ]
    )
