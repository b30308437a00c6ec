"""Data sources and storage: landing files, SQL databases and stored tables."""
