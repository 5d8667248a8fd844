"""Tests of the library. ``TEST_DATA_DIR`` must name the folder that holds the sample data folders."""
