"""Tidegauge: PySpark jobs that turn market time series into daily regime signals."""
