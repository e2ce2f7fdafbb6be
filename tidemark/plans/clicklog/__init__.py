"""Pipelines for the website click log, stored as directories of JSON Lines files."""
