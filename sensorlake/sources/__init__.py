"""Readers and writers: declared-schema tables, SQL views, capture files, wide CSVs, metrics, the readings table."""
