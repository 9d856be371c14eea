"""Seat availability, adjacency and reservations."""
