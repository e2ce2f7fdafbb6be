"""User profiles, device stream enrichment and user activity metrics."""
