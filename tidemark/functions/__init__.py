"""Column expressions for timestamps, text and JSON. All run in the JVM and never raise on bad data."""
