"""Ingest downloaded pages, archives, CSV files and workbooks into the data lake and typed staging tables."""
