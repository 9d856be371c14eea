"""Entry points for traffic and demand."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.flights.routes import get_stored_routes
from tarmac.plans.traffic import estimates, reports
from tarmac.sources.tables import Source, open_tables


def route_traffic_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up flights, bookings, passengers and distinct travellers by route and month, route, origin and overall."""
    tables = open_tables(spark, source)
    return reports.roll_up_route_traffic(
        get_stored_routes(tables), tables.bookings, tables.passengers
    )


def booking_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each route's cumulative booked passengers by days before departure."""
    tables = open_tables(spark, source)
    return reports.compute_booking_curves(
        get_stored_routes(tables), tables.bookings, tables.passengers
    )


def approx_route_travellers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct travellers per route, weekly and season to date."""
    tables = open_tables(spark, source)
    return estimates.approx_route_travellers(
        get_stored_routes(tables), tables.bookings, tables.passengers
    )


def approx_lead_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of booking lead time per route."""
    tables = open_tables(spark, source)
    return estimates.approx_lead_time_quantiles(
        get_stored_routes(tables), tables.bookings
    )


def approx_hot_flight_searches(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Find the flights that account for more than ``share`` of all seat searches (0.1% by default)."""
    return estimates.find_hot_flight_searches(
        open_tables(spark, source).seat_requests, share
    )
