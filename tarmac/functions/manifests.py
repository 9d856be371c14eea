"""Parsing and serialization of manifests, which store a booking's passengers in one delimited string.

Records have the form ``name,person id,seat id,price id`` and are separated by ``|``. There is no quoting or escaping.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    split,
    substring_index,
    transform,
    trim,
    when,
)

RECORD_SEPARATOR = "|"
FIELD_SEPARATOR = ","
RECORD_FIELDS = ("person_name", "person_id", "seat_id", "price_id")

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_RECORD_PATTERN = rf"^[^,]*+,[^,]*+,{_INTEGER_PATTERN},{_INTEGER_PATTERN}\z"


def split_manifest(manifest: Column | str) -> Column:
    """Split a manifest on the record separator, keeping blank entries. A null manifest returns an empty array."""
    return coalesce(split(manifest, "\\" + RECORD_SEPARATOR), array())


def is_record(piece: Column) -> Column:
    """Check that a manifest entry is neither empty nor all spaces."""
    return trim(piece) != ""


def extract_records(manifest: Column | str) -> Column:
    """Return a manifest's non-blank records, including malformed ones."""
    return F.filter(split_manifest(manifest), is_record)


def is_well_formed(record: Column) -> Column:
    """Check that a record has exactly four fields and that the last two are 64-bit integers."""
    return (
        record.rlike(_RECORD_PATTERN)
        & seat_of(record).isNotNull()
        & extract_price_id(record).isNotNull()
    )


def seat_of(record: Column) -> Column:
    return _extract_field(record, 3).try_cast("bigint")


def extract_price_id(record: Column) -> Column:
    return _extract_field(record, 4).try_cast("bigint")


def parse_record(record: Column) -> dict[str, Column]:
    """Parse a well-formed record into typed columns keyed by field name. The two string fields are not trimmed."""
    return dict(
        zip(
            RECORD_FIELDS,
            (
                _extract_field(record, 1),
                _extract_field(record, 2),
                seat_of(record),
                extract_price_id(record),
            ),
        )
    )


def seats_asked(manifest: Column | str) -> Column:
    """Return the distinct seat ids in a manifest's well-formed records."""
    return array_distinct(
        transform(F.filter(split_manifest(manifest), is_well_formed), seat_of)
    )


def serialize_record() -> Column:
    """Serialize a ``passengers`` row as a record, or return null if a field is null or contains a separator."""
    comma = lit(FIELD_SEPARATOR)
    name, person_id, seat_id, price_id = (
        col(field).cast("string") for field in RECORD_FIELDS
    )
    has_separator = concat(name, person_id).rlike(
        f"[{FIELD_SEPARATOR}{RECORD_SEPARATOR}]"
    )
    return when(
        ~has_separator, concat(name, comma, person_id, comma, seat_id, comma, price_id)
    )


def _extract_field(record: Column, position: int) -> Column:
    return substring_index(
        substring_index(record, FIELD_SEPARATOR, position), FIELD_SEPARATOR, -1
    )
