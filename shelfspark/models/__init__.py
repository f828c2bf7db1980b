"""Models trained on the stored tables."""
