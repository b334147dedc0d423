"""Readers and writers for input tables, CSV files, raw ingested records and published outputs."""
