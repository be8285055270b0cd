"""Seasonality analysis of weekly death counts on Apache Spark."""

__version__ = "0.1.0"
