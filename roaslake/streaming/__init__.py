"""Structured Streaming versions of the batch jobs.

Corrections can arrive months late and must still be applied, so no stream uses a watermark. Spark
may replay a micro-batch after a restart; every sink here is idempotent.
"""
