"""Lake-level jobs: build, refresh, backfill and inspect."""
