"""Resampling, aggregation and compression of the sensor history."""
