"""Data sources and sinks: raw folders, stored tables and the lake catalog."""
