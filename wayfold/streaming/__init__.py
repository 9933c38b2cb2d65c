"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_...`` function takes a streaming DataFrame and a checkpoint location and returns the running
query. By default the query processes all available data and stops; pass ``trigger`` to keep it running. A query
restarted from the same checkpoint resumes where the previous run ended. Late-arriving rows are never dropped.
"""
