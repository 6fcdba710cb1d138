"""Incremental table updates from file streams, with exactly-once semantics and no loss of late-arriving rows."""
