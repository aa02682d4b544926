"""Structured Streaming jobs: file ingestion into staging, running daily sales and status counts.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it left off,
and writes each micro-batch idempotently (a replayed batch replaces its own output), so no row is
lost or counted twice across a restart.
"""
