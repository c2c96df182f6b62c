"""Ingest source CSV files into tables and export tables to CSV."""
