"""Models trained on the published tables and the raw input files."""
