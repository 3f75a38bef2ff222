"""Regressors for the length-of-stay model.

Each is trained to predict ``target`` from the ``inputs`` array and adds its prediction as an ``estimate`` column.
"""

from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession


class Regressor(Protocol):
    """Interface that a regressor must implement to be registered in ``REGRESSORS``."""

    @classmethod
    def fit(cls, examples: DataFrame, **options) -> Self:
        """Train on one or more ``(inputs, target, draw)`` rows, where ``draw`` is a deterministic random number."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a regressor written by :meth:`save`."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted parameters to a model directory."""

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column to a batch or streaming DataFrame."""


REGRESSORS: dict[str, type[Regressor]] = {}
