"""Corpus table access and Spark helpers shared by the operators."""

import os
from collections.abc import Callable
from functools import wraps
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode_outer,
    isnull,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tarmac.operators.bloom import BloomFilter
from tarmac.session import apply_defaults, overridden
from tarmac.sources.scratch import materialize_counted
from tarmac.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Upper bound on the average shuffle read per task, even if the session is configured with few shuffle partitions.
TASK_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns, overwriting columns of the same name.

    Passing the struct through ``explode`` prevents downstream filters from evaluating it a second time.
    """
    apply_defaults(df.sparkSession)
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, explode_outer(array(struct_col)))
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], flag_col: str
) -> DataFrame:
    """Return the rows for which ``operator`` sets ``flag_col`` to true, with their original schema and values."""
    original_col = unique_column_name(docs, "original")
    return (
        operator(docs.withColumn(original_col, struct("*")))
        .where(flag_col)
        .select(f"{original_col}.*")
    )


def row_key() -> Column:
    """Build a key that distinguishes documents even when ids are duplicated or null. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("variant")
    )


def select_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one document per retained key, given each document's ``row_key`` and ``kept`` flag in ``keep_flags``.

    Most rows are neither dropped nor duplicated. A Bloom filter on the affected ids lets those rows skip the shuffle.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    affected, affected_count = materialize_counted(
        key_stats.where("NOT kept OR copies > 1")
    )
    bloom = BloomFilter.sized_for(affected_count)
    blocks = bloom.build(affected, xxhash64("row_key.doc_id"))
    unaffected, candidates = (
        bloom.screen(
            docs.select(struct("*").alias("row")), xxhash64("row.doc_id"), blocks, how
        ).select("row.*")
        for how in ("left_anti", "left_semi")
    )

    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    tiebreaker = to_json(
        struct(
            *(candidates[i] for i, name in enumerate(docs.columns) if name != "text")
        )
    )
    dropped_keys = affected.where("NOT kept").select(col("row_key").alias(key_col))
    retained = candidates.withColumn(key_col, row_key()).join(
        dropped_keys, key_col, "left_anti"
    )
    ranked = retained.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    return unaffected.union(
        ranked.where(col(row_num_col) == 1).drop(key_col, row_num_col)
    )


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a uniform number in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows deterministically by content hash."""
    sample_key = deterministic_uniform(lit("sample"), *df.columns)
    return (
        df.where(sample_key < 4 * max_rows / max(df.count(), 1))
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
    )


def estimate_shuffle_partitions(spark: SparkSession, shuffle_bytes: int) -> int:
    """Return the partition count for a shuffle of ``shuffle_bytes``, using the session setting as the minimum."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(shuffle_bytes / TASK_BYTES),
    )


def releasing_shuffles(operator: Callable) -> Callable:
    """Decorate ``operator`` to clean up shuffle files as soon as each of its table writes completes.

    A multi-step job then only needs enough local disk for its largest step, rather than for all steps combined.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs):
        spark = apply_defaults(df.sparkSession)
        with overridden(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            return operator(df, *args, **kwargs)

    return wrapper
