"""Incremental forms of the daily jobs: day-by-day runs and Structured Streaming feeds.

Each keeps its progress in a folder below the session's checkpoint root (or a
folder the caller names), recomputes only the days new input affects, and
overwrites exactly those day partitions, so a restart loses and repeats
nothing.
"""
