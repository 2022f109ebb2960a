"""Structured Streaming jobs: continuous inbox loading and attendance maintenance."""
