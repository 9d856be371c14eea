"""Parse manifests into passenger rows, and serialize passenger rows into manifests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from tarmac.functions.manifests import (
    RECORD_SEPARATOR,
    parse_record,
    is_record,
    is_well_formed,
    serialize_record,
    split_manifest,
)
from tarmac.operators.verdicts import is_accepted, reject


def explode_manifests(requests: DataFrame) -> DataFrame:
    """Explode ``manifest`` into one row per record. Blank entries are dropped but still count toward ``record_index``."""
    exploded = requests.select(
        "*", posexplode(split_manifest("manifest")).alias("record_index", "record_text")
    )
    return exploded.where(is_record(col("record_text"))).drop("manifest")


def type_passenger_records(records: DataFrame) -> DataFrame:
    """Parse ``record_text`` into four typed columns. Malformed records get nulls and the reason ``bad_manifest``."""
    record = col("record_text")
    validated = reject(records, "bad_manifest", ~is_well_formed(record))
    return validated.withColumns(
        {
            name: when(is_accepted(), field)
            for name, field in parse_record(record).items()
        }
    )


def pack_manifests(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Build each booking's manifest in seat order, with counts of serialized and unserializable rows.

    A manifest is a single value, so this is the only job that must process all of a booking's rows in one task.
    """
    entry = when(isnotnull("record"), struct("seat_id", "record"))
    manifests = (
        passengers.select(
            "booking_number", "seat_id", serialize_record().alias("record")
        )
        .where("booking_number IS NOT NULL")
        .groupBy("booking_number")
        .agg(
            array_join(
                sort_array(collect_list(entry))["record"], RECORD_SEPARATOR
            ).alias("manifest"),
            count("record").alias("packed_rows"),
            count_if(isnull("record")).alias("skipped_rows"),
        )
    )
    all_bookings = bookings.select("booking_number").join(
        manifests, "booking_number", "left"
    )
    return all_bookings.fillna({"manifest": "", "packed_rows": 0, "skipped_rows": 0})
