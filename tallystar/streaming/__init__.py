"""Structured Streaming jobs: broker messages to staging, and streams built on it."""
