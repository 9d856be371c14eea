"""Return flights and onward connections for each arrival.

Joining arrivals to departures produces too many rows at hubs, so both reports use as-of running aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, last, row_number, struct, when

from tarmac.operators.joins import lookup, union_by_name
from tarmac.operators.timelines import aggregate_as_of
from tarmac.plans.flights.routes import MIN_CONNECTION_MINUTES, filter_complete_routes
from tarmac.sources.scratch import materialize

MAX_LAYOVER_MINUTES = 360

_LEG_KEY = ("airport", "towards")


def return_flight_options(flights: DataFrame, seat_map: DataFrame) -> DataFrame:
    """Count each flight's later return flights with a vacant pair not split by the aisle, and find the earliest."""
    flights_with_pairs = flights.join(
        seat_map.where("strict_pairs != 0"), "flight_code", "left_semi"
    )
    arrivals = _get_arrivals(flights, after_minutes=0)
    options = aggregate_as_of(
        arrivals,
        _aggregate_departures(filter_complete_routes(flights_with_pairs)).withColumn(
            "first", struct("minute", "first_code")
        ),
        _LEG_KEY,
        ahead=True,
        option_count=F.sum("flights"),
        first=F.min("first"),
    )
    return lookup(arrivals, options, [*_LEG_KEY, "minute"]).selectExpr(
        "flight_code",
        "coalesce(option_count, 0) AS option_count",
        "first.first_code AS return_code",
        "first.minute - minute AS wait_minutes",
    )


def find_flight_connections(
    flights: DataFrame,
    min_layover: int = MIN_CONNECTION_MINUTES,
    max_layover: int = MAX_LAYOVER_MINUTES,
) -> DataFrame:
    """Count onward flights and destinations in each arrival's layover window, and find the earliest connection.

    Flights back to the arrival's origin are excluded: they are counted per route and subtracted from the
    airport totals.
    """
    routes = materialize(
        filter_complete_routes(flights).drop("flight_date", "aircraft_id")
    )
    arrivals = _get_arrivals(routes, min_layover)
    departures = _aggregate_departures(routes)

    # Scanning backwards in time, emit deltas as each departure enters and then leaves the look-ahead window.
    window_exit_sql = f"minute - {max_layover - min_layover + 1}"
    deltas = departures.withColumn(
        "previous", lag("minute").over(Window.partitionBy(*_LEG_KEY).orderBy("minute"))
    )
    deltas = deltas.selectExpr(
        *_LEG_KEY,
        f"""stack(3,
                minute,                             flights,  1,
                {window_exit_sql},                     -flights, 0,
                greatest({window_exit_sql}, previous), 0L,       -1
            ) AS (minute, flights, destinations)""",
    )
    airport_deltas = deltas.groupBy("airport", "minute").agg(
        F.sum("flights").alias("flights"), F.sum("destinations").alias("destinations")
    )
    airport_totals = aggregate_as_of(
        arrivals,
        union_by_name([airport_deltas, _find_next_departures(departures)]),
        ["airport"],
        ahead=True,
        flights=F.sum("flights"),
        destinations=F.sum("destinations"),
        next=F.min("next"),
    )
    return_totals = aggregate_as_of(
        arrivals, deltas, _LEG_KEY, ahead=True, flights_back=F.sum("flights")
    )
    return (
        lookup(
            lookup(arrivals, airport_totals, ["airport", "minute"]),
            return_totals,
            [*_LEG_KEY, "minute"],
        )
        .fillna(0, ["flights", "destinations", "flights_back"])
        .selectExpr(
            "flight_code",
            "flights - flights_back AS connection_count",
            "destinations - IF(flights_back > 0, 1, 0) AS destination_count",
            """CASE WHEN flights = flights_back THEN NULL
                    WHEN next.towards = towards THEN next.first_elsewhere
                    ELSE next.first_code END AS first_connection""",
        )
    )


def _get_arrivals(flights: DataFrame, after_minutes: int) -> DataFrame:
    """Return each flight's arrival airport and earliest onward departure minute. ``towards`` is its origin."""
    return flights.selectExpr(
        "flight_code",
        "destination AS airport",
        "origin AS towards",
        f"arrives + {after_minutes} AS minute",
    )


def _aggregate_departures(flights: DataFrame) -> DataFrame:
    """Return the number of ``flights`` and the lowest flight code per route and departure minute."""
    return (
        flights.selectExpr(
            "origin AS airport",
            "destination AS towards",
            "departs AS minute",
            "flight_code",
        )
        .groupBy(*_LEG_KEY, "minute")
        .agg(count("*").alias("flights"), F.min("flight_code").alias("first_code"))
    )


def _find_next_departures(departures: DataFrame) -> DataFrame:
    """Return the top two departures per airport and minute, each with the next flight to a different destination.

    An arrival excludes only one destination, so the first two destinations in each minute are sufficient.
    """
    rank_window = Window.partitionBy("airport", "minute").orderBy("first_code")
    desc_window = Window.partitionBy("airport").orderBy(
        desc("minute"), desc("first_code")
    )
    alt_code = when(
        lag("towards").over(desc_window) != col("towards"),
        lag("first_code").over(desc_window),
    )
    return (
        departures.withColumn("place", row_number().over(rank_window))
        .where("place <= 2")
        .withColumn("turn", alt_code)
        .withColumn("first_elsewhere", last("turn", ignorenulls=True).over(desc_window))
        .select(
            "airport",
            "minute",
            struct("minute", "first_code", "towards", "first_elsewhere").alias("next"),
        )
    )
