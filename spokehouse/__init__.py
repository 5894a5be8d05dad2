"""A Spark data warehouse for bike-share station feeds and related weather data."""

__version__ = "0.1.0"
