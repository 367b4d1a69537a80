"""Readers for the warehouse inputs."""

from starload.sources.tables import SourceTables, conform, read_source_tables, read_table

__all__ = ["SourceTables", "conform", "read_source_tables", "read_table"]
