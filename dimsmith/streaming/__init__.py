"""Structured Streaming jobs: run log, batch status, state counts, balance
fact and extract landing, each restartable from its checkpoint."""
