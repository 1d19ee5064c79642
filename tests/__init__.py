"""Tests for visitmart. The TEST_DATA_DIR environment variable points to the provided source tables."""
