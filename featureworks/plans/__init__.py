"""End-to-end jobs that read from a location, combine operators and models, and write tables."""
