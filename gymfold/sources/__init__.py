"""Reading tables, staging intermediate results and publishing changes."""
