"""Demand metrics that allow approximation, so aggregation state stays small regardless of group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tarmac.functions.times import seconds_between, week_start
from tarmac.plans.bookings.parties import get_booked_passengers
from tarmac.plans.flights.routes import FLIGHT_LOOKUP_KEY, ROUTE_KEY

# 2 ** 13 HyperLogLog registers give a standard error of about 1.1%.
SKETCH_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LEAD_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_route_travellers(
    routes: DataFrame, bookings: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Estimate distinct travellers per route and week, and cumulatively by merging the weekly HLL sketches."""
    cumulative_window = Window.partitionBy(*ROUTE_KEY).orderBy("week_start")
    # Hash the ID first, because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("person_id"), SKETCH_BITS)
    return (
        get_booked_passengers(passengers.where("person_id IS NOT NULL"), bookings)
        .join(routes.where("flight_date IS NOT NULL"), "flight_code")
        .groupBy(*ROUTE_KEY, week_start("flight_date").alias("week_start"))
        .agg(sketch.alias("sketch"))
        .select(
            *ROUTE_KEY,
            "week_start",
            hll_sketch_estimate("sketch").alias("week_travellers"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "travellers_to_date"
            ),
        )
    )


def approx_lead_time_quantiles(routes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Estimate lead time quantiles per route, in seconds from booking to the start of the flight date."""
    lead_seconds = seconds_between(
        col("time_of_booking"), col("flight_date").cast("timestamp_ntz")
    )
    quantiles = percentile_approx(
        lead_seconds, list(LEAD_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        bookings.where("time_of_booking IS NOT NULL")
        .join(routes.where("flight_date IS NOT NULL"), "flight_code")
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("booking_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LEAD_QUANTILES)
            ),
        )
    )


def find_hot_flight_searches(searches: DataFrame, share_threshold: float) -> DataFrame:
    """Return the (flight number, date) keys whose share of searches with a complete key exceeds ``share_threshold``.

    Deduplicating redelivered searches already requires a shuffle. Aggregating afterwards yields one partial count
    per task and flight, so a sketch would save nothing, and the counts are exact.
    """
    counts = (
        searches.dropna(subset=list(FLIGHT_LOOKUP_KEY))
        .groupBy(*FLIGHT_LOOKUP_KEY)
        .agg(count("*").alias("search_count"))
    )
    return counts.where(
        col("search_count")
        > share_threshold * counts.select(F.sum("search_count")).scalar()
    )
