"""Prepare hourly electricity price and weather data with Spark, and forecast the next 24 hours."""

__version__ = "0.1.0"
