"""Structured Streaming jobs: latest order state, live counts and sessions."""
