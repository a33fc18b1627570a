"""Readers for incoming CSV files, text lines, storage event notifications and stored tables."""
