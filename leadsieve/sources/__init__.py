"""Readers and writers for CRM exports, uploads, Parquet tables and CSV reports."""
