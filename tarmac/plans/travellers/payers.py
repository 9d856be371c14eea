"""Analytics on payers, the people and companies that pay for bookings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, row_number

from tarmac.functions.text import fold_name
from tarmac.operators.clustering import cluster_rows
from tarmac.operators.constraints import any_null
from tarmac.plans.bookings.parties import with_party_size
from tarmac.plans.bookings.round_trips import PAYER_KEY, PURCHASE_KEY
from tarmac.plans.flights.routes import ROUTE_KEY


def find_payer_spelling_variants(bookings: DataFrame) -> DataFrame:
    """Find cardholder names with multiple spellings that differ only in case, whitespace or Unicode form."""
    spellings = (
        bookings.where("cardholders_name IS NOT NULL")
        .groupBy("cardholders_name")
        .count()
    )
    return (
        spellings.withColumn("payer_key", fold_name(col("cardholders_name")))
        .groupBy("payer_key")
        .agg(
            count("*").alias("spelling_count"),
            F.sum("count").alias("booking_count"),
            expr(
                "min(struct(-count, cardholders_name)).cardholders_name AS usual_spelling"
            ),
            F.max("count").alias("usual_count"),
        )
        .where("spelling_count > 1")
    )


def find_top_payers_per_route(
    bookings: DataFrame, passengers: DataFrame, routes: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` payers per route, ranked by passenger rows, then bookings, then issuer and name.

    Spark applies the rank limit within each task before shuffling by route, so busy routes do not cause skew.
    """
    rank_window = Window.partitionBy(*ROUTE_KEY).orderBy(
        desc("passenger_rows"), desc("booking_count"), *PAYER_KEY
    )
    return (
        with_party_size(bookings.where(~any_null(PAYER_KEY)), passengers)
        .join(routes, "flight_code")
        .groupBy(*ROUTE_KEY, *PAYER_KEY)
        .agg(
            F.sum("passenger_rows").alias("passenger_rows"),
            count("*").alias("booking_count"),
        )
        .select(
            *ROUTE_KEY,
            row_number().over(rank_window).alias("payer_rank"),
            *PAYER_KEY,
            "passenger_rows",
            "booking_count"
        )
        .where(col("payer_rank") <= top_n)
    )


def segment_payers(
    bookings: DataFrame, passengers: DataFrame, flights: DataFrame, num_segments: int
) -> DataFrame:
    """Cluster payers by booking count, mean party size and mean lead time."""
    payer_features = (
        with_party_size(bookings.where(~any_null(PURCHASE_KEY)), passengers)
        .join(flights.where("flight_date IS NOT NULL"), "flight_code")
        .groupBy(*PAYER_KEY)
        .agg(
            count("*").alias("booking_count"),
            avg("passenger_rows").alias("mean_party"),
            expr(
                "avg(datediff(flight_date, CAST(time_of_booking AS DATE))) AS mean_lead_days"
            ),
        )
    )
    return cluster_rows(
        payer_features,
        ["ln(booking_count)", "mean_party", "mean_lead_days"],
        num_segments,
        "segment_id",
    )
