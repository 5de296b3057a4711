"""Product catalog loading, maintenance, export and reporting."""
