"""Aggregation, delivery and reporting pipelines for the app activity topic."""
