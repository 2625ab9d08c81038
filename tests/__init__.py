"""Library test suite. Sample deliveries are read from the directory set in TEST_DATA_DIR."""
