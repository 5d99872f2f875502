"""Reading the landed tables of a source folder.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files). Reads are lazy: Catalyst prunes the
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class SourceTables:
    """Lazy accessors for the operational extract and the warehouse state
    of a previous load, all stored as Parquet in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
