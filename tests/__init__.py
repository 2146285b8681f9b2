"""Test suite for shelfwise. ``TEST_DATA_DIR`` must point to the sample table directory."""
