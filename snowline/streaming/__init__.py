"""Structured Streaming jobs.

Each job processes all available source files in micro-batches and returns its output table. Rerun it with the same
output directory to ingest new files or resume after an interruption: Spark restarts from the checkpoint and replays
at most the unfinished batch, and all writes are idempotent.

Readings can arrive years late and must still be included, so no job drops rows by watermark.
"""
