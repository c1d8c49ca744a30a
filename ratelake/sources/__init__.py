"""Readers of the landed tables and of raw API payloads."""
from ratelake.sources.tables import RateTables, read_layer

__all__ = ["RateTables", "read_layer"]
