"""Structured Streaming jobs that keep tables up to date while both schemas are in use.

Each job processes its feed's available data in micro-batches and returns the resulting table.
When rerun with the same ``out_dir``, it resumes from its checkpoint and picks up new files. With
``follow`` it keeps running until its query is stopped.

No job uses a watermark, because late-arriving changes must still be applied.
"""
