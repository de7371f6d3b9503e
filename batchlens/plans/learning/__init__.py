"""Machine learning models for batches and sensors, trained on historical data."""
