"""Readers and writers: input tables, CSV files, JSON documents and incrementally merged tables."""
