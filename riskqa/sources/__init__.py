"""Readers and writers: Parquet tables, JSONL event logs, metric text and dataset folders."""
