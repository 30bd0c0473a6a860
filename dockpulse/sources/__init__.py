"""Readers and writers for stored tables, topics, snapshot archives and the CSV history."""
