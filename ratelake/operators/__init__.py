"""DataFrame-to-DataFrame operators of the Bronze, Silver and Gold layers.

Every operator is keyed by ``series_id`` and lazy: it only declares a plan and
leaves the physical strategy to Catalyst and adaptive execution.
"""
