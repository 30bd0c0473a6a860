"""Structured Streaming transformations and exactly-once sinks."""
