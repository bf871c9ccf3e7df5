"""Business reports computed directly from the source extracts."""
