"""Readers and writers for CSV uploads, Parquet tables, the streaming input folder and the company ledger."""
