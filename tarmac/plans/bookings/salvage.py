"""Recover the intended fields of malformed manifest records without imputing values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rtrim

from tarmac.functions.manifests import RECORD_FIELDS
from tarmac.functions.text import parse_integer
from tarmac.operators.constraints import any_null
from tarmac.operators.joins import lookup
from tarmac.operators.labelling import FieldModel
from tarmac.sources.scratch import materialize

# Fields should be comma-delimited, but some senders use semicolons.
SEPARATORS = ",;"


def learn_record_fields(passengers: DataFrame) -> FieldModel:
    """Fit a model of the name, document, seat and fare fields on all stored passengers."""
    return FieldModel.fit(passengers, RECORD_FIELDS, f"[{SEPARATORS}]")


def repair_records(records: DataFrame, model: FieldModel) -> DataFrame:
    """Add the most likely values of the four fields in each ``record_text``, and whether all were found (``repaired``).

    Text fields are unmodified substrings of the record. A numeric field is null unless its substring parses as a
    64-bit integer, so ``14C`` is labelled as a seat but not coerced to a number. Trailing separators are ignored.
    """
    trimmed = materialize(
        records.withColumn("content", rtrim("record_text", lit(SEPARATORS)))
    )
    fields = model.label(trimmed.where("content != ''"), "content")
    fields = fields.withColumns(
        {column: parse_integer(col(column)) for column in ("seat_id", "price_id")}
    )
    is_repaired = (~any_null(RECORD_FIELDS)).alias("repaired")
    return lookup(trimmed, fields, "content").select(
        *records.columns, *RECORD_FIELDS, is_repaired
    )
