"""Readers for an input folder that contains one ``NAME.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import apply_defaults
from tarmac.sources.schemas import INBOXES, TABLES


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all rows of a table using its declared schema."""
    return spark.read.schema(TABLES[table].ddl).parquet(table_path(data_dir, table))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns from ``df`` by name and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in TABLES[table].columns.items()
        )
    )


def deduplicate_inbox_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop duplicate rows from an inbox table. Stored tables are returned unchanged."""
    if table not in INBOXES:
        return df
    # Search rows are narrow, so hashing whole rows is faster than sorting by key and can merge with a later distinct.
    if table == "seat_requests" and not df.isStreaming:
        return df.distinct()
    # Duplicates match in every column. Including target_table lets a filter on it be pushed down to the scan.
    return df.dropDuplicates(
        [
            column
            for column in (INBOXES[table].key, "target_table")
            if column in df.columns
        ]
    )


class Tables:
    """Exposes the tables of an input folder as attributes, such as ``tables.flights``.

    Stored tables are read as is. Inbox tables are deduplicated to remove redelivered rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self.data_dir = data_dir

    def read(self, table: str) -> DataFrame:
        return deduplicate_inbox_rows(
            scan_table(self.spark, self.data_dir, table), table
        )

    def with_retired(self, table: str) -> DataFrame:
        """Return the table plus its retired keys. An input folder is immutable, so it has none."""
        return self.read(table)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise AttributeError(table)
        return self.read(table)


# A report's data source: the path of an input folder, or an existing Tables instance such as a Store.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)
