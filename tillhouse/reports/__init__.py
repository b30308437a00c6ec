"""Read-only reports over the feeds, the fact table and the logs."""
