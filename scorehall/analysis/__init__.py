"""Read-only reports on candidates, questions and data quality."""
