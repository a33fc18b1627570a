"""Utilities for the file systems accessible from the Spark session."""
