"""Audit stored flights for schedule mismatches and aircraft rotation conflicts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
)

from tarmac.functions.times import epoch_minute_to_timestamp, iso_weekday
from tarmac.plans.flights.admission import scheduled_weekdays
from tarmac.plans.flights.routes import FLIGHT_LOOKUP_KEY, with_previous_flight


def flight_weekday_audit(flights: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Compare each flight's weekday with its scheduled weekdays. ``on_schedule`` is null if either is unknown."""
    weekday = iso_weekday("flight_date")
    return scheduled_weekdays(flights, weekdays).select(
        "flight_code",
        weekday.alias("flight_weekday"),
        array_join(col("weekdays").cast("array<string>"), ",").alias(
            "scheduled_weekdays"
        ),
        array_contains("weekdays", weekday).alias("on_schedule"),
    )


def schedule_gaps(
    weekdays: DataFrame, flights: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the dates in a season on which a scheduled flight is missing or duplicated."""
    season_dates = sequence(lit(first_day), lit(last_day))
    expected = (
        weekdays.distinct()
        .withColumn("flight_date", explode(season_dates))
        .where(iso_weekday("flight_date") == col("weekday"))
        .select(*FLIGHT_LOOKUP_KEY)
    )
    actual = flights.where(col("flight_date").between(first_day, last_day))
    return (
        expected.join(
            actual.groupBy(*FLIGHT_LOOKUP_KEY).agg(count("*").alias("flight_count")),
            list(FLIGHT_LOOKUP_KEY),
            "left",
        )
        .fillna(0, "flight_count")
        .where("flight_count != 1")
        .withColumn("finding", expr("IF(flight_count = 0, 'missing', 'repeated')"))
    )


def check_aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Compute the ground time between each aircraft's consecutive flights and flag airport mismatches."""
    return with_previous_flight(
        flights.where("aircraft_id IS NOT NULL"), "aircraft_id"
    ).select(
        "flight_code",
        "aircraft_id",
        epoch_minute_to_timestamp("departs").alias("departure_time"),
        "previous_flight",
        expr("departs - landed AS ground_minutes"),
        expr("origin != landed_at AS airport_break"),
    )
