"""Structured Streaming forms of the incremental jobs.

Each job reads arriving files with an explicit schema, remembers what it has
processed in its checkpoint folder, and writes idempotently, so a restart
after a stop neither loses nor repeats data.
"""
