"""Transformations from raw data to the report, its data quality checks and its alerts.

All operators take and return DataFrames without writing to storage.
"""
