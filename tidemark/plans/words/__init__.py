"""Windowed counts, lateness metrics and trends for the topic of `time,word` lines."""
