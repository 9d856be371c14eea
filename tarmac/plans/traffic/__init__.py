"""Exact and approximate traffic and demand metrics per route and flight."""
