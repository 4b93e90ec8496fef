"""Restartable Structured Streaming jobs: landing, mix leaderboards and description generation."""
