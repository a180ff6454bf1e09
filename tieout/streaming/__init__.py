"""Structured Streaming jobs that incrementally update tables as files arrive.

Spark may replay a micro-batch after a failure. Each output table records the last batch ID or date it
committed and skips replays, which gives exactly-once semantics. No job uses an event-time watermark,
so late rows are never dropped.
"""
