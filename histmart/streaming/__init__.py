"""Streaming jobs that incrementally update stored tables as files arrive.

These jobs use no watermarks, because late data must never be dropped. The target table itself
serves as their state, and each micro-batch writes only the rows or partitions that it changes.
"""
