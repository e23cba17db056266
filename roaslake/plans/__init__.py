"""Pipeline jobs that read inputs, compose operators, handle control flow and write results.

Every job is safe to rerun after being interrupted at any point.
"""
