"""Structured Streaming jobs that keep tables up to date between the daily refreshes.

Windowed jobs bound their state with a watermark. Jobs that must handle arbitrarily late corrections or
duplicates keep their state in stored tables instead, which avoids unbounded streaming state. They read
only the partitions that a micro-batch affects and recompute only the matches it contains.
"""
