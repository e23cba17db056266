"""Statistical models built on the staged data and the report.

Spark aggregates the data to a summary of bounded size, such as a daily series or a histogram, and
model fitting iterates over that summary only. Results are deterministic.
"""
