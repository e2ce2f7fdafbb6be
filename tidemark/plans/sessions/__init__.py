"""Sessionization of activity files and device events with a five-minute inactivity gap."""
