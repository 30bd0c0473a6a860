"""Spark jobs that turn bike-share station and weather feeds into utilisation history and forecasts."""

__version__ = "0.1.0"
