"""Silver and gold table definitions and their batch update logic."""
