"""Structured Streaming jobs: click activity, active users per minute, landed-file merges."""
