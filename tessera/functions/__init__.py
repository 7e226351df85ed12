"""Column expressions: recodes, calendar keys and missing-value tests."""
