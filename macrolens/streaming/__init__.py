"""Structured Streaming jobs: incremental landing, rollup and upsert.

Every job keeps a checkpoint, so a stopped query resumes where it left off,
and its sink writes are idempotent per micro-batch id, so a batch replayed
after a failure replaces its own earlier output instead of adding to it.
"""
