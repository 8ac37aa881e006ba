"""Readers for Parquet tables, CSV exports, xlsx workbooks, report archives and logs."""
