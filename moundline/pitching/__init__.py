"""Pitches: run-value targets, fastball baselines, features, data checks and pitcher reports."""
