"""Destination recommendations based on travel history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    isnotnull,
    sort_array,
)

from tarmac.operators.joins import lookup
from tarmac.plans.bookings.parties import get_flight_passengers
from tarmac.sources.scratch import materialize


def recommend_destinations(
    passengers: DataFrame,
    bookings: DataFrame,
    routes: DataFrame,
    cutoff: date,
    top_n: int,
) -> DataFrame:
    """Recommend up to ``top_n`` airports that others had flown to before ``cutoff`` and the traveller had not.

    Airports the traveller has only departed from rank first, then the most popular destinations among travellers with
    the same home airport, then the most popular overall. The model is one ranked list per home airport, so the cost
    is linear in the number of travellers, and array sizes are bounded by the number of airports.
    """
    past_flights = routes.where(
        (col("flight_date") < cutoff) & isnotnull("destination")
    )
    travellers = materialize(
        get_flight_passengers(
            past_flights, passengers.where("person_id IS NOT NULL"), bookings
        )
        .groupBy("person_id")
        .agg(
            expr(
                "nvl(min(struct(origin IS NULL, flight_date, flight_code, origin)).origin, '') AS home"
            ),
            sort_array(collect_set("origin")).alias("left_from"),
            collect_set("destination").alias("visited"),
        )
    )
    # Only visited airports are filtered out, so size(visited) + top_n entries suffice, rounded up to a power of two.
    travellers = travellers.withColumn(
        "depth", expr(f"shiftleft(1, int(ceil(log2(size(visited) + {top_n}))))")
    )
    candidates_expr = "array_except(concat(array_except(left_from, never_visited), favourites), visited)"
    return (
        lookup(
            travellers,
            _get_popular_destinations(travellers, past_flights),
            ["home", "depth"],
        )
        .selectExpr("person_id", f"posexplode(slice({candidates_expr}, 1, {top_n}))")
        .selectExpr("person_id", "pos + 1 AS suggestion_rank", "col AS destination")
    )


def _get_popular_destinations(
    travellers: DataFrame, past_flights: DataFrame
) -> DataFrame:
    """For each (``home``, ``depth``), list that home's top ``depth`` destinations, then the overall top ``depth``."""
    visits = travellers.selectExpr("home", "depth", "explode(visited) AS airport")
    visitor_counts = materialize(
        visits.groupBy("home", "airport").agg(
            count("*").alias("count"), F.max("depth").alias("depth")
        )
    )
    ranked_airports = expr("sort_array(collect_list(struct(-count, airport))).airport")
    overall_ranking = (
        visitor_counts.groupBy("airport")
        .agg(F.sum("count").alias("count"))
        .select(ranked_airports)
    )
    never_visited = (
        past_flights.select("origin")
        .subtract(visitor_counts.select("airport"))
        .select(collect_list("origin"))
    )
    return (
        visitor_counts.groupBy("home")
        .agg(
            ranked_airports.alias("nearby"),
            expr("bit_count(max(depth) - 1) AS deepest"),
        )
        .selectExpr(
            "*",
            "explode(transform(sequence(0, deepest), power -> shiftleft(1, power))) AS depth",
        )
        .select(
            "home",
            "depth",
            concat(
                F.slice("nearby", 1, "depth"),
                F.slice(overall_ranking.scalar(), 1, "depth"),
            ).alias("favourites"),
            never_visited.scalar().alias("never_visited"),
        )
    )
