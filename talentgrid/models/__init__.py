"""Model training, scoring and the isolation forest."""
