"""Models trained on trip and revenue data."""
