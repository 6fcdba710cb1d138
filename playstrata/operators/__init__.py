"""Generic DataFrame operators with no playlist-specific logic."""
