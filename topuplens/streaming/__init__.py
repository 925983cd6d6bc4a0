"""Structured Streaming jobs that incrementally update stored tables.

Orders count toward their event date however late they arrive, so no job uses a watermark. Running
totals, windows and sessions are stored in date-partitioned tables rather than in executor memory,
and a batch touches only the partitions that its records belong to.
"""
