"""Sources and sinks: delivered files, Parquet tables, databases and CSV results."""
