"""Library test suite. TEST_DATA_DIR must point to the directory of sample tables."""
