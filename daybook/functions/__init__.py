"""Column expressions for both batch and streaming DataFrames.

All use only built-in Spark functions and are independent of the session time zone and locale.
Timestamps are ``timestamp_ntz`` throughout.
"""
