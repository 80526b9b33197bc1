"""Reading the input tables and storing derived tables."""

from scholarmail.sources.tables import SchemaMismatch, Tables, read_table

__all__ = ["SchemaMismatch", "Tables", "read_table"]
