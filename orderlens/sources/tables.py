"""Readers for the raw tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read raw table ``name`` from a catalog database, keeping the declared columns in
    their declared order and types."""
    table = spark.table(f"{database}.{name}")
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


class RawTables:
    """Lazy accessors for the raw tables, from Parquet under a root folder or, with
    ``database``, from tables of that name in the session catalog.

    Each attribute is a DataFrame; nothing is read until an action runs, so unused
    tables and columns cost nothing.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        if (root is None) == (database is None):
            raise ValueError("give exactly one of root and database")
        self.spark = spark
        self.root = root
        self.database = database
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.database is not None:
                self._frames[name] = read_catalog_table(self.spark, self.database, name)
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
