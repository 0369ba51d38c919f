"""Runnable jobs: each takes a session and the location of the landed tables."""
