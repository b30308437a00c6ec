"""Analytical models built from the fact table and customer records."""
