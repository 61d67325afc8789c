"""Column expressions: paths, capture times, GPS text and XML text."""
