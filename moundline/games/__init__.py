"""Game data: schedule responses, game messages, audits and joins to pitch data."""
