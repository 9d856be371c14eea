"""Check the travel documents in booking requests against stored passengers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import lookup, bloom_filter_by_batch
from tarmac.operators.verdicts import filter_accepted
from tarmac.plans.bookings.manifests import explode_manifests, type_passenger_records
from tarmac.sources.scratch import materialize_counted

_TRAVELLER_KEY = ["person_id", "person_name"]

_STATUS_SQL = """CASE WHEN document_rows = 0 THEN 'new_document'
                  WHEN same_name_rows = 0 THEN 'other_name'
                  ELSE 'known' END"""


def check_travel_documents(requests: DataFrame, passengers: DataFrame) -> DataFrame:
    """For each well-formed manifest record, count the stored rows matching on document, and on document and name.

    A Bloom filter of the requested documents prefilters passengers, the largest table, during the scan, so only
    candidate matches are shuffled.
    """
    records = filter_accepted(type_passenger_records(explode_manifests(requests)))
    requested, record_count = materialize_counted(
        records.select("request_id", "record_index", *_TRAVELLER_KEY)
    )
    name_counts = (
        bloom_filter_by_batch(passengers, requested, record_count, ["person_id"])
        .groupBy(*_TRAVELLER_KEY)
        .count()
    )
    document_counts = name_counts.groupBy("person_id").agg(
        F.sum("count").alias("document_rows")
    )
    with_name_counts = lookup(
        requested,
        name_counts.withColumnRenamed("count", "same_name_rows"),
        _TRAVELLER_KEY,
    )
    with_counts = lookup(with_name_counts, document_counts, "person_id").fillna(
        0, ["document_rows", "same_name_rows"]
    )
    return with_counts.selectExpr(
        *requested.columns,
        "document_rows",
        "same_name_rows",
        f"{_STATUS_SQL} AS status",
    )
