"""Data quality checks for outages, stuck probes, spikes and other faults in the logged data."""
