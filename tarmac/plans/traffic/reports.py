"""Exact traffic metrics per route. ``routes`` are flights with both airports; null flight dates are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, get, isnull, lit, trunc

from tarmac.operators.joins import union_by_name
from tarmac.plans.bookings.parties import get_flight_passengers, with_party_size
from tarmac.plans.flights.routes import ROUTE_KEY
from tarmac.sources.scratch import materialize

# Grouping columns for each grain of the traffic report.
GRAINS = {
    "route_month": (*ROUTE_KEY, "month_start"),
    "route": ROUTE_KEY,
    "origin": ("origin",),
    "total": (),
}


def roll_up_route_traffic(
    routes: DataFrame, bookings: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Count flights, bookings, passenger rows and distinct travellers at each of the ``GRAINS``.

    Distinct counts are not additive across grains, so passenger rows are aggregated once by traveller, route and
    month, then deduplicated by traveller at each coarser grain. Every step is an aggregation, so skew from a shared
    ``person_id`` is reduced map-side before the shuffle.
    """
    finest_grain = GRAINS["route_month"]
    flights = routes.where("flight_date IS NOT NULL").withColumn(
        "month_start", trunc("flight_date", "month")
    )
    booking_counts = bookings.groupBy("flight_code").agg(
        count("*").alias("booking_count")
    )
    flight_metrics = flights.join(booking_counts, "flight_code", "left").selectExpr(
        *finest_grain, "1L AS flight_count", "booking_count"
    )

    per_traveller = get_flight_passengers(flights, passengers, bookings).groupBy(
        "person_id", *finest_grain
    )
    per_traveller = materialize(per_traveller.agg(count("*").alias("passenger_rows")))
    distinct_travellers = per_traveller.where("person_id IS NOT NULL")
    travellers_by_grain = []
    for grain in GRAINS.values():
        distinct_travellers = (
            distinct_travellers
            if grain == finest_grain
            else distinct_travellers.select("person_id", *grain).distinct()
        )
        travellers_by_grain.append(
            distinct_travellers.selectExpr(*grain, "1L AS traveller_count")
        )

    count_columns = [
        "flight_count",
        "booking_count",
        "passenger_rows",
        "traveller_count",
    ]
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns]
    additive_totals = (
        union_by_name([flight_metrics, per_traveller])
        .groupBy(*finest_grain)
        .agg(*sum_exprs[:-1])
        .rollup(*finest_grain)
        .agg(*sum_exprs[:-1])
    )
    totals = (
        union_by_name([additive_totals, *travellers_by_grain])
        .groupBy(*finest_grain)
        .agg(*sum_exprs)
    )
    grain_index = sum(isnull(column).cast("int") for column in finest_grain)
    return totals.select(
        get(lit(list(GRAINS)), grain_index).alias("grain"),
        *finest_grain,
        *count_columns,
    )


def compute_booking_curves(
    routes: DataFrame, bookings: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Count booked passenger rows by route and days before departure, with a running total and cumulative share."""
    route_window = Window.partitionBy(*ROUTE_KEY)
    return (
        with_party_size(bookings.where("time_of_booking IS NOT NULL"), passengers)
        .where("passenger_rows > 0")
        .join(routes.where("flight_date IS NOT NULL"), "flight_code")
        .groupBy(
            *ROUTE_KEY,
            expr("datediff(flight_date, CAST(time_of_booking AS DATE)) AS days_before"),
        )
        .agg(F.sum("passenger_rows").alias("passenger_rows"))
        .withColumn(
            "rows_so_far",
            F.sum("passenger_rows").over(route_window.orderBy(desc("days_before"))),
        )
        .withColumn(
            "share_so_far",
            col("rows_so_far") / F.sum("passenger_rows").over(route_window),
        )
    )
