"""Collect metrics during a write, so it can be validated without a second scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


class WriteMismatchError(RuntimeError):
    """Raised when the observed metrics of a write differ from the expected values."""


class WriteMetrics:
    """Collects named counts and sums over the rows of one write, which may span several batches.

    Tables attach it after their last shuffle. Spark counts each task of that stage once, however
    often it or an earlier stage is retried, so executor loss does not affect the metrics.
    """

    def __init__(self, **aggregates: Column) -> None:
        self._totals = aggregates
        self._steps: list[Observation] = []

    def attach(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation that collects the metrics on its next write."""
        self._steps.append(Observation())
        return df.observe(
            self._steps[-1], *(expr.alias(name) for name, expr in self._totals.items())
        )

    def readings(self) -> dict[str, int] | None:
        """Return the metric totals of the completed write, or None if the write was skipped."""
        if not self._steps:
            return None
        return {
            name: sum(observation.get.get(name) or 0 for observation in self._steps)
            for name in self._totals
        }

    def expect(self, description: str, **expected: object) -> None:
        """Raise ``WriteMismatchError`` if the observed metrics differ from ``expected``."""
        observed = self.readings()
        if observed is not None and observed != expected:
            raise WriteMismatchError(
                f"The write of {description} measured {observed}, not {expected}"
            )
