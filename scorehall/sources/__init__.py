"""Table definitions, data sources and storage."""
