"""App visit analytics. A visit is a user session with a five-minute inactivity gap."""
