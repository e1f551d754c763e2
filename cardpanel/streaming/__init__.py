"""Structured Streaming jobs: feature upkeep, online store sync, request
scoring, lookup health counts and daily score drift."""
