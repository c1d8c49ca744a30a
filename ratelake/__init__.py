"""ratelake: daily interest-rate series on Spark.

Raw API responses land as Bronze records, are typed, cleaned and checked into
Silver, and are summarised into monthly and annual Gold tables.  Every layer is
written only for the series that pass its quality gates.  All work is expressed
with Spark DataFrames and built-in expressions, keyed by ``series_id`` so any
number of series run in one job.
"""

from ratelake.spec import GoldRules, IngestRules, SilverRules

__all__ = ["GoldRules", "IngestRules", "SilverRules"]
