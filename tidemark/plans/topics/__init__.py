"""Topic operations: ingestion, subscription, relaying and monitoring."""
