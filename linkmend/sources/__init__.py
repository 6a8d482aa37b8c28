"""Readers and writers: Parquet input tables, CSV exchange files, the published mapping."""
