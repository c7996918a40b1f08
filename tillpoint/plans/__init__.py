"""End-to-end jobs: warehouse builds, analysis runs and incremental loads."""
