"""Build and maintain the typed, deduplicated silver tables."""
