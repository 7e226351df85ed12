"""Reading, staging, validating and exporting tables."""
