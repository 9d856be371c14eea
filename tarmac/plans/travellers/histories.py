"""Booking history per travel document (``person_id``). Empty and shared IDs are treated like any other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lag

from tarmac.functions.times import epoch_minute_to_timestamp
from tarmac.operators.components import connected_components, build_group_edges
from tarmac.operators.intervals import INTERVAL_COLUMNS, count_overlaps
from tarmac.operators.joins import lookup
from tarmac.plans.bookings.parties import get_booked_passengers


def flights_taken(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the distinct booked (``person_id``, ``flight_code``) pairs."""
    passengers_with_id = passengers.where("person_id IS NOT NULL")
    return (
        get_booked_passengers(passengers_with_id, bookings)
        .select("person_id", "flight_code")
        .distinct()
    )


def summarize_traveller_histories(
    traveller_flights: DataFrame, flights: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Return each traveller's count of dated flights, first and last date, longest gap and most frequent destination.

    Flights are pre-aggregated by date and destination, so window partitions stay small even for a widely shared ID.
    """
    dated_flights = flights.where("flight_date IS NOT NULL").join(
        schedules, "flight_number", "left"
    )
    daily_counts = (
        traveller_flights.join(dated_flights, "flight_code")
        .groupBy("person_id", "flight_date", "destination_airport")
        .count()
    )
    previous_date = lag("flight_date").over(
        Window.partitionBy("person_id").orderBy("flight_date")
    )
    visit_count = F.sum("count").over(
        Window.partitionBy("person_id", "destination_airport")
    )
    destination_sort_key = (
        "IF(destination_airport IS NULL, NULL, struct(-visits, destination_airport))"
    )
    return (
        daily_counts.withColumn("gap_days", datediff("flight_date", previous_date))
        .withColumn("visits", visit_count)
        .groupBy("person_id")
        .agg(
            F.sum("count").alias("flight_count"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            expr(
                "IF(sum(count) > 1, coalesce(max(gap_days), 0), NULL) AS longest_gap_days"
            ),
            expr(
                f"min({destination_sort_key}).destination_airport AS usual_destination"
            ),
        )
    )


def traveller_flight_clashes(
    traveller_flights: DataFrame, timed_flights: DataFrame
) -> DataFrame:
    """Return the flights that overlap in time with other flights of the same traveller, with the overlap count."""
    intervals = traveller_flights.join(timed_flights, "flight_code")
    return lookup(
        intervals,
        count_overlaps(intervals, ["person_id"]),
        ["person_id", *INTERVAL_COLUMNS],
        "inner",
    ).select(
        "person_id",
        "flight_code",
        epoch_minute_to_timestamp("departs").alias("departure_time"),
        col("overlap_count").alias("clash_count"),
    )


def travel_circles(passengers: DataFrame) -> DataFrame:
    """Group travellers into connected components by shared bookings. ``circle_id`` is the component's minimum ID."""
    passengers_with_id = passengers.where("person_id IS NOT NULL")
    edges = build_group_edges(
        passengers_with_id.where("booking_number IS NOT NULL"),
        ["booking_number"],
        "person_id",
    )
    components = connected_components(edges).toDF("person_id", "circle")
    circles = components.groupBy("circle").agg(
        F.min("person_id").alias("circle_id"), count("*").alias("circle_size")
    )
    return (
        passengers_with_id.select("person_id")
        .distinct()
        .join(lookup(components, circles, "circle"), "person_id", "left")
        .selectExpr(
            "person_id",
            "coalesce(circle_id, person_id) AS circle_id",
            "nvl(circle_size, 1) AS circle_size",
        )
    )
