"""End-to-end jobs: the panel, its cleaning, snapshots and data checks."""
