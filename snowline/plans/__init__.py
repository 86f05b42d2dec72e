"""Batch jobs.

Each job takes a SparkSession and an input directory, and returns its result. Jobs that write output also take an
output directory, which defaults to a new directory under `spark.checkpoint.dir`. Rejected input is written to
`rejected` in the output directory.
"""
