"""Structured Streaming jobs.

No job sets a watermark, because late-arriving actions and calls must still be processed. Writes are
keyed by micro-batch ID, so replaying a batch after a restart is idempotent.
"""
