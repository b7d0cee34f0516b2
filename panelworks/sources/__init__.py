"""Readers and writers: Parquet tables, SQL databases, landing directories and the signed API."""
