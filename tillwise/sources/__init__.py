"""Table readers with declared schemas."""

from tillwise.sources.tables import Tables, read_table, SCHEMAS

__all__ = ["Tables", "read_table", "SCHEMAS"]
