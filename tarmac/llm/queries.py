"""Entry points that run each corpus operator on the tables in an input directory and return row-level results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tarmac.llm import (
    byte_bpe,
    exact_dedup,
    extraction,
    language_model,
    manifest,
    mixing,
    near_dedup,
    neighbours,
    periodic_runs,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    topics,
)
from tarmac.llm.corpus import read_table, resolve_tokenizer_path
from tarmac.operators.joins import union_by_name
from tarmac.sources.scratch import create_scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

# Downweight large groups in favour of small ones: most strongly by source, then by language, then by topic.
TRAINING_MIX = (
    mixing.Margin("source", exponent=0.5),
    mixing.Margin("lang", exponent=0.7),
    mixing.Margin("topic", exponent=0.95),
)
TRAINING_SHARE = 0.6


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the crawl's own text in a variety of layouts."""
    pages = read_table(spark, data_dir, "pages")
    model = extraction.fit_page_model(
        extraction.generate_examples(pages), disguise=False
    )
    extracted = extraction.extract_main_text(pages, model)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def mix_sources(
    spark: SparkSession, data_dir: str, share: float = TRAINING_SHARE, seed: int = 0
) -> DataFrame:
    """Assign each document a sampling probability that flattens the source, language and topic distributions."""
    docs = topics.with_topics(read_table(spark, data_dir, "documents"))
    mixed = mixing.mix_documents(docs, TRAINING_MIX, share, seed=seed)
    error_cols = (f"{margin.column}_miss" for margin in TRAINING_MIX)
    return mixed.select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        "probability",
        "selected",
        *error_cols,
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE and return digests of the token ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode_tokens(encoded, ranks).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 4096,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the model's context window."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > context_tokens).alias("over_limit"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the one to keep in each group."""
    groups = exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Group documents that share most of their five-word shingles, and mark the one to keep in each group."""
    groups = near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fixed checks and the rules learned from the labels, and report each document's rejection reason."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    hash_bits: int | None = None,
    steps: int = language_model.STEPS,
) -> DataFrame:
    """Score every document with a language model trained on an 80% split of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_documents(
        docs, is_held_out, hash_bits=hash_bits, steps=steps
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    shards_dir: str | None = None,
    shard_bytes: int = sharding.SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards (in scratch space by default) and return their shard assignments."""
    output_dir = shards_dir or create_scratch_folder(spark, "shards").path
    sharded = sharding.write_shards(
        read_table(spark, data_dir, "documents"), output_dir, shard_bytes
    )
    return sharded.select("doc_id", "shard", "local_depth", "n_bytes")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in an earlier document, and summarize the result."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def write_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of the documents (in scratch space by default) and return their inclusion proofs."""
    output_dir = manifest_dir or create_scratch_folder(spark, "manifest").path
    manifest.build_manifest(read_table(spark, data_dir, "documents")).write(output_dir)
    saved_manifest = manifest.Manifest.read(spark, output_dir)
    return manifest.with_proofs(saved_manifest.leaves, saved_manifest.nodes)


def verify_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Verify each document against a saved manifest, read from ``<data_dir>/manifest`` by default.

    Each id with missing rows gets an extra output row, with ``verified`` false and ``n_lost`` instead of digests.
    """
    saved_manifest = manifest.Manifest.read(
        spark, manifest_dir or f"{data_dir}/manifest"
    )
    docs = read_table(spark, data_dir, "documents")
    results = manifest.verify_documents(docs, saved_manifest).drop("proof")
    return union_by_name(
        [results, manifest.find_missing_documents(docs, saved_manifest)]
    ).fillna({"verified": False, "n_lost": 0})


def collapse_repeats(
    spark: SparkSession, data_dir: str, min_repeats: float = periodic_runs.MIN_REPEATS
) -> DataFrame:
    """Find runs of consecutively repeated word sequences and collapse each run to a single occurrence."""
    collapsed = periodic_runs.collapse_periodic_runs(
        read_table(spark, data_dir, "documents"), min_repeats=min_repeats
    )
    return collapsed.select("doc_id", "runs", "collapsed")


def similar_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    recall: float = neighbours.TARGET_RECALL,
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.where(col("vec_id") % query_every == 0), vectors, k, recall
    )
