"""Structured Streaming jobs that keep the lake up to date as files and lines arrive.

Spark may replay a micro-batch after a restart, so every handler here is idempotent.
No job uses a watermark: a line counts toward its month no matter how late it arrives.
"""
