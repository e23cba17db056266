"""Follow-up analyses built on the same staged data as the daily report.

Like the operators, these are pure DataFrame transformations that write nothing to storage.
"""
