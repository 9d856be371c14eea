"""Streaming demand metrics: hourly booking requests, search bursts and search-to-booking conversions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sequence,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.manifests import extract_records
from tarmac.functions.times import hour_start, time_bucket_index, seconds_between
from tarmac.operators.joins import lookup
from tarmac.plans.flights.routes import FLIGHT_LOOKUP_KEY
from tarmac.plans.seats.vacancy import disallows_cross_aisle
from tarmac.sources.folders import Folder
from tarmac.streaming.sinks import AVAILABLE_NOW, Trigger, UpsertTable, for_each_batch

# Session gap: a search more than this long after the previous one for the same flight starts a new burst.
BURST_GAP_MINUTES = 15
# Attribution window: a booking request matches a search if it is made at most this long after it.
FOLLOW_UP_MINUTES = 30
# Number of salt values for the searches of one flight and time bucket. Existing checkpoints depend on this value.
SEARCH_SALTS = 4


def hourly_table(output: Folder) -> UpsertTable:
    return UpsertTable(output / "hourly", ["hour_start", "card_issued_by"])


def track_booking_rate(
    requests: DataFrame, output: Folder, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Count requests and travellers per clock hour and card issuer, updating past hours when late rows arrive."""
    hourly_counts = (
        requests.where("time_of_booking IS NOT NULL")
        .groupBy(
            hour_start(col("time_of_booking")).alias("hour_start"), "card_issued_by"
        )
        .agg(
            count("*").alias("request_count"),
            F.sum(size(extract_records("manifest"))).alias("traveller_count"),
        )
    )
    return for_each_batch(
        hourly_counts, output / "progress", hourly_table(output).upsert, trigger
    )


def burst_table(output: Folder) -> UpsertTable:
    return UpsertTable(output / "bursts", FLIGHT_LOOKUP_KEY)


def track_search_bursts(
    searches: DataFrame, output: Folder, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally sessionize searches into bursts for each flight number and date.

    Searches in the same ``BURST_GAP_MINUTES`` time bucket always belong to one burst, so the state holds only one
    aggregate per flight and bucket. After each micro-batch, the bursts of the affected flights are recomputed from
    those aggregates, which allows a late search to merge two bursts.
    """
    period_stats = (
        searches.dropna(subset=list(FLIGHT_LOOKUP_KEY))
        .groupBy(
            *FLIGHT_LOOKUP_KEY,
            time_bucket_index(col("requested_at"), BURST_GAP_MINUTES).alias("period"),
        )
        .agg(
            F.min("requested_at").alias("burst_start"),
            F.max("requested_at").alias("burst_end"),
            count("*").alias("search_count"),
            count_if(disallows_cross_aisle()).alias("strict_count"),
        )
    )
    period_sink = UpsertTable(output / "periods", [*FLIGHT_LOOKUP_KEY, "period"])
    burst_sink = burst_table(output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        period_sink.upsert(batch_df, batch_id)
        burst_sink.upsert(
            merge_periods(
                period_sink.read().join(batch_df, list(FLIGHT_LOOKUP_KEY), "left_semi")
            ),
            batch_id,
        )

    return for_each_batch(period_stats, output / "progress", upsert_batch, trigger)


def merge_periods(period_stats: DataFrame) -> DataFrame:
    """Merge each flight's time bucket aggregates into bursts. The time range bounds each window partition's size."""
    flight_window = Window.partitionBy(*FLIGHT_LOOKUP_KEY).orderBy("period")
    gap = col("burst_start") - lag("burst_end").over(flight_window)
    return (
        period_stats.withColumn(
            "starts_burst", gap > expr(f"INTERVAL {BURST_GAP_MINUTES} MINUTES")
        )
        .withColumn("burst", count_if("starts_burst").over(flight_window))
        .groupBy(*FLIGHT_LOOKUP_KEY, "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("search_count").alias("search_count"),
            F.sum("strict_count").alias("strict_count"),
        )
        .drop("burst")
    )


def searched_flights(searches: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up the flight code for each search, dropping searches that match no flight.

    Run this as a separate, stateless query: only then can Spark split the skewed partition of a popular flight.
    """
    return lookup(searches, directory, FLIGHT_LOOKUP_KEY, "inner").select(
        "request_id", "flight_code", "requested_at"
    )


def match_searches_to_requests(
    searches: DataFrame, requests: DataFrame, num_salts: int = SEARCH_SALTS
) -> DataFrame:
    """Join searches to booking requests for the same outbound flight made up to ``FOLLOW_UP_MINUTES`` later.

    Either side may be a stream and may arrive first. The join key includes the time bucket, and each request probes
    its own bucket and the previous one. This spreads a popular flight across tasks and only compares rows close in
    time. Salting handles skew within a bucket: each search gets one of ``num_salts`` salts, and each request all.
    """
    salted_searches = searches.select(
        col("request_id").alias("search_id"),
        "flight_code",
        "requested_at",
        time_bucket_index(col("requested_at"), FOLLOW_UP_MINUTES).alias("period"),
        pmod(F.hash("request_id"), lit(num_salts)).alias("salt"),
    )
    booking_bucket = time_bucket_index(col("time_of_booking"), FOLLOW_UP_MINUTES)
    replicated_requests = requests.select(
        col("request_id").alias("booking_request_id"),
        "flight_code",
        "time_of_booking",
        explode(sequence(booking_bucket - 1, booking_bucket)).alias("period"),
    ).withColumn("salt", explode(lit(list(range(num_salts)))))
    wait_seconds = seconds_between(col("requested_at"), col("time_of_booking"))
    return (
        salted_searches.join(replicated_requests, ["flight_code", "period", "salt"])
        .where(
            f"time_of_booking BETWEEN requested_at AND requested_at + INTERVAL {FOLLOW_UP_MINUTES} MINUTES"
        )
        .select(
            "search_id",
            "booking_request_id",
            "flight_code",
            wait_seconds.alias("wait_seconds"),
        )
    )
