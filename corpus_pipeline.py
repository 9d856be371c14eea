"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage is checkpointed as Parquet in the shared checkpoint directory and read back by the next, so losing an
executor only reruns tasks of the current stage. Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from tarmac.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality, topics
from tarmac.llm.corpus import (
    read_table,
    filter_by_operator,
    sanitize_text,
    resolve_tokenizer_path,
)
from tarmac.llm.queries import RANK_FILE, TRAINING_MIX, TRAINING_SHARE
from tarmac.session import build_session
from tarmac.sources.scratch import materialize, temporary_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality checks or the rules learned from the ``labels`` table.

    Null and empty texts fail, long texts are not truncated, and duplicate rows get the same result. Empty input
    produces empty output, and retained rows are unchanged.
    """
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_operator(
        docs, lambda df: quality.evaluate_quality(df, rules), "kept"
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first.

    Null text is treated as empty, long texts are not truncated, null ids sort last, and duplicate rows collapse to
    one. Empty input produces empty output, and retained rows are unchanged.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by five-word shingle similarity of at least 0.8.

    Null and empty texts never match, long texts are not truncated, null ids sort last, and duplicate rows collapse to
    one. Empty input produces empty output, and retained rows are unchanged.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token share of each source, language and topic.

    Uses the ``topic`` column if present, and otherwise learns topics from these documents. Null values keep their
    existing share. Documents are weighted by their full word count, which is zero for null and empty texts. Duplicate
    rows are kept or dropped together. Empty input produces empty output, and retained rows are unchanged.
    """

    def mix(df: DataFrame) -> DataFrame:
        return mixing.mix_documents(
            topics.with_topics(df), TRAINING_MIX, TRAINING_SHARE
        )

    return filter_by_operator(docs, mix, "selected")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and flag whether they decode back to the same text.

    Null and empty texts have no tokens, long texts are not truncated, and duplicate rows are preserved. Empty input
    produces empty output. Other columns pass through, except ``token_ids``, ``n_tokens`` and ``round_trips``, which
    are overwritten.
    """
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANK_FILE))
    replaced = ("text", "token_ids", "n_tokens", "round_trips")
    other_cols = struct(
        *(
            docs[i]
            for i, name in enumerate(docs.columns)
            if name.lower() not in replaced
        )
    )
    decoded = byte_bpe.decode_tokens(
        byte_bpe.encode_texts(docs.select(other_cols.alias("others"), "text"), ranks),
        ranks,
    )
    return decoded.select(
        "others.*",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == sanitize_text().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    args = parser.parse_args()
    with build_session() as spark, temporary_scratch(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
