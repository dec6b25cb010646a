"""Skew-resistant operators for data in which one key holds a large share of the rows.

The operators rely on two bounds. A time series has at most one row per key and second, so each key
has at most 86,400 rows per day. A summary with a few rows per key and day grows with the date range
rather than the data volume, so it can be sorted in a single task per key.
"""
