"""Errors raised by layer jobs."""


class QualityGateError(ValueError):
    """A layer refused to write because a quality gate failed.

    ``failures`` holds a bounded sample of ``(series_id, gate, observed)``
    tuples; the full report is a table written by the job.
    """

    def __init__(self, layer: str, failures: list[tuple], failing_series: int):
        self.layer = layer
        self.failures = failures
        self.failing_series = failing_series
        shown = ", ".join(f"series {s}: {g} (observed {o})" for s, g, o in failures)
        super().__init__(f"{layer} quality gate failed for {failing_series} series: {shown}")


class MissingColumnsError(ValueError):
    """Stored records lack columns a layer needs."""
