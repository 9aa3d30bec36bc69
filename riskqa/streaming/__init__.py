"""Structured Streaming jobs over rolled log files: ingest, running metrics, span emission,
request scoring, input drift and edge latency.

Sources are Spark file sources (a directory or a glob of files); every query
has a checkpoint, so a restart resumes without losing or doubling input.
Running aggregates keep sums and counts in state and derive rates and
zero-filled rows in ``foreachBatch``, writing one partition per batch id so a
replayed batch replaces only its own output.
"""
