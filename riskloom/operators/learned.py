"""JSON persistence for the small state that operators fit on training data."""

from __future__ import annotations

from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from riskloom.sources import storage


class JsonSerializable:
    """Base class for dataclasses with JSON-serializable fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state to a single JSON file, overwriting any existing file."""
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance from a JSON file written by ``save``."""
        return cls(**storage.read_json(spark, path))
