"""Table schemas and loading."""

from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Tables, read_table, tables

__all__ = ["SCHEMAS", "Tables", "read_table", "tables"]
