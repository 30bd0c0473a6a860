"""Batch jobs that connect the operators to their sources and sinks."""
