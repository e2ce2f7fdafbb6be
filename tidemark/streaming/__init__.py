"""Streaming runtime: jobs, output tables, replay of recordings and progress metrics."""
