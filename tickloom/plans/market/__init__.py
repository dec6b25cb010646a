"""Daily market-wide analytics: rankings, totals, indexes and asset correlations.

The number of assets per day is unbounded, so no job sorts a whole day in a single task. Only tables
with one row per calendar day are broadcast.
"""
