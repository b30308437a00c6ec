"""Retail jobs that process landed files through bronze, silver and gold and maintain control and audit tables."""
