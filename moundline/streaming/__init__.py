"""Structured Streaming jobs.

Rows can arrive weeks late and must not be dropped, so no stream sets a watermark. Every sink is
idempotent per micro-batch, which makes results independent of order, batch size and restarts.
"""
