"""Airline jobs and reports, with one package per domain.

In each package, ``queries`` contains the entry points, which take a session and an input directory; read-only ones
also accept a store. The other modules implement the logic as DataFrame transformations.

The ``.sql`` files contain equivalent queries in plain SQL.
"""
