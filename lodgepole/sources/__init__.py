"""Readers and writers: landed tables, raw CSV files, per-city staging and JSON profile reports."""
