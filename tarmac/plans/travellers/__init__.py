"""Traveller and payer analytics: profiles, co-traveller groups and destination recommendations."""
