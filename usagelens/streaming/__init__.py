"""Structured Streaming upkeep of the staged events and the daily mart."""
