"""Structured Streaming jobs over a landing folder of delivered detection files.

Each job reads new Parquet files as they land (the file source records which
files it has processed in the checkpoint), keeps per-detection state in the
state store where it needs memory across deliveries, and writes to an
exactly-once file sink.  Stopping a job at any point and starting it again
with the same checkpoint resumes without loss or repeats.
"""
