"""Batch jobs.

Each module defines DataFrame transformations and named jobs that take `(spark, data_dir)` and apply
them to a data directory. The `sql` directories hold equivalent reference queries for the tests.
"""
