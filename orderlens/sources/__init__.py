"""Schemas, readers and writers for the restaurant and delivery tables."""

from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import RawTables, read_table

__all__ = ["SCHEMAS", "RawTables", "read_table"]
