"""Data sources and sinks: extracts, databases, the warehouse, the topic and scratch storage."""
