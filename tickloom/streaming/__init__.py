"""Structured Streaming jobs.

Each `start_...` function takes its input, an output location and a `Schedule`, and returns the
running query. The named jobs, which take `(spark, data_dir)`, use them to process all available
input in a data directory. Rerunning with the same `work_dir` resumes from the checkpoint.

Quotes may arrive days late and must still be included, which rules out watermarks. State that grows
with history is therefore stored in the output tables, partitioned by hour, so a micro-batch touches
only the hours that it has rows for.
"""
