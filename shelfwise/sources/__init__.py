"""Read the shop's tables and CSV files, and publish results."""
