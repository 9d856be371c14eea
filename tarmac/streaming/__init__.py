"""Continuous jobs, implemented as Structured Streaming queries.

Late rows are never dropped and redelivered rows are deduplicated however late they arrive, so the streams have no
watermarks. State is keyed by row ID or by a short time bucket, never by flight or payer alone.
"""
