"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing, tokenization and sharding.

Each operator is a DataFrame transformation, and ``queries`` applies the operators to an input directory.
"""
