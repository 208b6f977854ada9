"""Structured Streaming jobs that read Parquet files from landing folders.

The jobs don't use watermarks, because late-arriving rows must never be dropped. Results are independent of
micro-batch boundaries, redeliveries and restarts.
"""
