"""Idempotent batch jobs that read their inputs and persist their results."""
