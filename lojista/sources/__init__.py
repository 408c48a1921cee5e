"""Typed readers for the raw tables and landed files."""

from lojista.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
