"""Structured Streaming jobs over delivered readings.

Readings arrive as files in a landing folder. Each job reads them with ``readStream``, keeps
only the state its result needs (dropDuplicates keys, per-group aggregates), and writes to a
sink with a checkpoint, so a stopped job resumes without loss or duplicates.
"""
