"""Readers for the input formats: Parquet tables, JSON responses, workbooks and published documents."""
