"""Generic, domain-independent DataFrame transformations."""
