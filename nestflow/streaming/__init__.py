"""Structured Streaming jobs over appended source tables.

Each job reads a table as a stream of appended files, keeps its progress in a
checkpoint next to its output, and writes through an exactly-once sink: an
append file sink, or ``foreachBatch`` writes that are idempotent per batch id.
A rerun resumes from the checkpoint, so nothing is lost or repeated.
"""
