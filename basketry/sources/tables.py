"""Lazy access to the raw retail tables of one folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.
Reading is lazy and per table, so a job that needs three tables scans only
those three, and Catalyst prunes their columns and pushes filters into the
Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.schemas import RAW_SCHEMAS


class Tables(Mapping):
    """A read-only mapping of table name to DataFrame.

    Built either from a folder of Parquet tables (``Tables.from_folder``) or
    from DataFrames in hand (``Tables(spark, frames={...})``), which is how
    tests feed small rows they build themselves.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tables:
        return cls(spark, folder=folder)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(name)
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            reader = self.spark.read
            # Known tables are read with their declared schema: columns bind
            # by name and no job is spent inferring the schema from footers.
            if name in RAW_SCHEMAS:
                reader = reader.schema(RAW_SCHEMAS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def as_stored(self, name: str) -> DataFrame:
        """A table with the columns its files really have, for checks against the declared schema."""
        return self._frames[name] if self.folder is None else self.spark.read.parquet(self.path(name))

    def __iter__(self):
        names = list(self._frames)
        for name in RAW_SCHEMAS:
            if name not in names:
                names.append(name)
        return iter(names)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_frames(self, **frames: DataFrame) -> Tables:
        """A copy where some tables are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, folder=self.folder, frames=merged)

    def register_views(self, names: list[str] | None = None) -> None:
        """Register tables as temporary views under their names for SQL."""
        for name in names or list(RAW_SCHEMAS):
            self[name].createOrReplaceTempView(name)


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Tables of a folder, read on first use."""
    return Tables.from_folder(spark, folder)
