"""Data quality checks on raw exports: invalid rows, conflicting values and rows that will not reach gold."""
