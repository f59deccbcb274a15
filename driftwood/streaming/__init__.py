"""Structured Streaming jobs: incremental, restartable versions of the batch loads."""
